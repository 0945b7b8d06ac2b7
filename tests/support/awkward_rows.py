"""Synthetic edge-case rows, deliberately malformed to test the library's robustness."""

import json
from datetime import datetime
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOLD_B = "\N{MATHEMATICAL BOLD CAPITAL B}"
ARABIC_DIGITS = "".join(chr(0x660 + digit) for digit in range(1, 10))
LONG_NAME = " ".join(f"palavra{letter}" for letter in "abcdefghijklmnopqrstuvwxyz" * 2)

NAMES = [
    "Eva",
    "Eva Lopes",
    "Eva Lopes Reis",
    f"{NBSP}Rui da Costa\n",
    "Lopes Reis e Sá",
    "ana (a.k.a.) \\E[x]* b",
    "Zé\x01do\x02\x04Mar",
    f"Jose{COMBINING_ACUTE} Nunes",
    f"{BOLD_B}eto Bravo",
    "Ὀδυσσεύς ΣΟΦΟΣ",
    "Ana 912345678 Paz",
    LONG_NAME,
    f"{LONG_NAME} mais",
    "1st Place",
    "\N{IDEOGRAPHIC SPACE}",
    "",
    None,
]
EMAILS = [
    "eva@example.org",
    f" eva@example.org{NBSP}",
    "EVA@example.org",
    "José-Ñ Ü@Exa-mple.PT",
    "a@b@c",
    "@",
    "961234567@example.org",
    "Eva Lopes <eva@example.org>",
    "no address",
    "",
    None,
]
PHONES = [
    "+351 912 345 678",
    "\t(21) 345 678 901 ",
    " 1234567 ",
    "12345678",
    ARABIC_DIGITS,
    "9" * 70,
    "912345678 ext. 4",
    "000000000",
    NBSP,
    None,
]
PROSE = [
    "Eva Lopes Reis met Evaristo, Eva_x, xEva and Eva Lopes; Eva Lopes Reis e Sá too.",
    "912345678Eva Lopes and Rui da Costa+351912345678",
    "Dear Helena Matos, Dear Mr Dr Sir Rui Paz, Contact Support, On Monday Ana",
    "Um Dois Tres Quatro Cinco Seis Sete",
    f"Ana{' ' * 144}Paz, Ana{' ' * 145}Paz, Dear{' ' * 200}Ana Paz",
    "write to 961234567@example.org, josé.silva@example.pt, .a@b.co, a@b.co_x, a@b.co.d1",
    "a@b.co@c.de x@y.zz.w@v.uu",
    f"{BOLD_B}Ana Paz, {BOLD_B}eto Bravo, {BOLD_B}a@b.co, ²Ana Paz, Jose{COMBINING_ACUTE} Nunes",
    f"🙂Ana{NBSP}Paz🙂 {ARABIC_DIGITS} 912{NBSP}345\n678",
    "\x01a\x01|Ana Paz\x02\x04 \x02\x03 Zé\x01do\x02\x04Mar $1 \\1",
    "ana (a.k.a.) \\E[x]* b wrote, ὀδυσσεύς σοφος did not; Ana 912345678 Paz",
    f"see {LONG_NAME} mais, {LONG_NAME}. {LONG_NAME[:-1]} {LONG_NAME.upper()}",
    "4111 1111 1111 1111, 10.0.0.1, 300.1.1.1.1, 001.2.3.255, +1 (743) 555-3824, (21) 98765-4321",
    "eva@example.org, rui@example.org",
    "eva lopes <EVA@example.org> and x+351 912 345 678",
    'a "quoted",\r\n text\r with \\ and \x00 and a tail ',
    "ask Eva Lopes",
    " ",
    "",
    None,
]
BODIES = [
    '{"a.b": {"name": "Eva Lopes"}, "a": {"b.name": "Rui Paz", "b": {"name": 7}}}',
    '{"name": "Ana Paz", "name": "Eva Lopes Reis", "n": 1.50e+3, "big": 123456789012345678901}',
    '{"": {"~/": [[["x@example.org"], []], null, {}, true]}, "e\\u006dail": "\\u0065@example.org"}',
    ' {"tel": " 12 ", "mobile": "[912345678]", "empty": ""}\n',
    "{}",
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 1} {"a": 2}',
    '{"a": 01}',
    '{"a": "line\nbreak"}',
    '"text"',
    *(
        json.dumps({"story": text, "owner": name})
        for text, name in zip(PROSE, cycle(NAMES))
    ),
]
TIMES = [datetime(2023, 12, 31, 23, 59, 59, 999999), datetime(2024, 1, 1), None]

_FIRST_ID = 10**12


def _rows(key="id", count=len(PROSE), **columns):
    return [
        {key: _FIRST_ID + i}
        | {name: values[i % len(values)] for name, values in columns.items()}
        for i in range(count)
    ]


def _build_extra_rows():
    ticket_columns = {
        "ticket_subject": PROSE[::-1],
        "requester_nome": [*NAMES, "eva lopes rei", "Eva Lopez", LONG_NAME[1:]],
        "requester_correio": EMAILS,
        "description": PROSE,
    }
    legacy = _rows(
        field1=NAMES, field2=EMAILS, field3=PHONES, field5=PROSE, created_at=TIMES
    )
    changes = _rows(
        "change_id",
        ticket_id=[_FIRST_ID, _FIRST_ID + 1, 7 * _FIRST_ID],
        op=["update", "delete", "DELETE", "insert"],
        changed_at=TIMES[:2],
        received_at=TIMES[:2],
        **ticket_columns,
    )
    members = [
        {"member_name": name, "member_email": email, "phones": phones}
        for name, email, phones in zip(NAMES, cycle(EMAILS), cycle([PHONES, [], None]))
    ]
    infos = [
        {"full_name": n, "email": e, "telefone": p}
        for n, e, p in zip(NAMES, EMAILS, PHONES)
    ]
    person_entity = {"start_pos": 0, "end_pos": 14, "label": "PER"}
    entities = [None, [None], [{"label": "PER"}], [person_entity, person_entity]]
    return {
        "support_tickets": _rows(created_at=TIMES, **ticket_columns),
        "contacts": _rows(
            pessoa=NAMES,
            mail=EMAILS,
            telefone=PHONES,
            observacoes=PROSE,
            created_at=TIMES,
        ),
        "projects": _rows(
            owner_nombre=NAMES, collaborator_emails=PROSE, notes=PROSE[::-1]
        ),
        "reviews": _rows(
            reviewer=NAMES, review_text=PROSE, reviewer_contact=EMAILS + PHONES
        ),
        "legacy_records": [*legacy, *legacy[:3], {"id": _FIRST_ID + 5}],
        "ticket_changes": [*changes[::-1], *changes[:4]],
        "order_docs": _rows(
            customer=[None, {}, {"info": {}}, *({"info": info} for info in infos)],
            team=[None, [], [None, {}], members],
            metadata=[
                None,
                {},
                {"sold_by": "Eva", "notes": PROSE[0], "remarks": PROSE},
            ],
        ),
        "collection_dump": _rows(
            "line_id", len(BODIES), collection_name=["odd/ones = 100%"], body=BODIES
        ),
        "annotated_texts": _rows(
            fold=["test"],
            kind=["prose", "prose", "cell"],
            body=PROSE[:-1],
            entities=entities[::-1],
        ),
    }


def write_edge_case_tables(source_dir, target_dir):
    """Copy the Parquet tables from ``source_dir`` to ``target_dir``, appending edge-case rows."""
    extra_rows = _build_extra_rows()
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        extra_table = pa.Table.from_pylist(extra_rows.get(path.stem, []), table.schema)
        pq.write_table(pa.concat_tables([table, extra_table]), target_dir / path.name)
