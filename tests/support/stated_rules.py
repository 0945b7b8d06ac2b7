"""Word lists and thresholds, defined independently of the library so tests catch wrong values."""

import calendar
from dataclasses import dataclass

DATABASE_TABLES = tuple(
    "support_tickets contacts employees projects reviews legacy_records".split()
)

# Capitalized words that start a phrase but are not part of a name.
STOP_WORDS = {
    *(day.name.title() for day in calendar.Day),
    *(month.name.title() for month in calendar.Month),
    *"""
    Address Agent And Article Assigned At Brasília Brazil But By Call Client Coimbra Company Contact
    Contacted Corporation Customer Dear Dr Email England English For France French From Group Hello
    In Inc Issues Limited Lisboa London Ltd Madam Madrid Mr Mrs Ms On Or Paris Phone Porto Portugal
    Portuguese Prof Regarding Regards Reported Sir Spain Spanish Support The To User With
    """.split(),
}


@dataclass(frozen=True)
class DetectionRules:
    """Column detection settings. Keywords are whitespace-separated."""

    sample_size: int = 100
    name_voters: int = 10
    email_percent: int = 50
    phone_percent: int = 50
    name_percent: int = 40
    whole_words: bool = False
    email_keywords: str = "correio correo mail"
    phone_keywords: str = (
        "cell celular fone mobile movel movil number numero phone tel whatsapp"
    )
    name_keywords: str = """
        approver aprovador assigned author autor client contact contato creator criador customer
        name nombre nome owner person pessoa proprietario reviewer revisor user usuario
    """
    veto_keywords: str = """
        amount assunto content conteudo data date descricao description email id item nota note
        observacao observacoes observation phone preco price product produto project projeto quantia
        subject telefone text title titulo valor value
    """


DEFAULT_RULES = DetectionRules()
SITE_RULES = DetectionRules(
    sample_size=500,
    email_percent=70,
    name_percent=60,
    name_keywords=f"{DEFAULT_RULES.name_keywords} field5 utilizador",
)
