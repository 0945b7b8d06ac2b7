"""All texts in these tests are synthetic, and many are deliberately malformed."""

import random
from itertools import product

import pytest

from tests.support import brute_force as bf
from tests.support.awkward_rows import COMBINING_ACUTE, ARABIC_DIGITS, BOLD_B, NBSP
from tests.support.samples import cells, evaluate_in_id_order, create_text_df
from understudy.functions import segments
from understudy.functions.patterns import EXTENDED_RULES, STOP_WORDS
from understudy.operators.prose import SpanFinder, names_on_file

KNOWN_NAMES = [
    "Eva",
    "Eva Lopes",
    "Eva Lopes Reis",
    "rui da costa",
    "Paz-Sá",
    "Ana\x01Paz",
    "a.b",
]
FRAGMENTS = [
    *"Eva Lopes Reis Ana Paz Sá Émile Müller Dear Mr rui da costa a b co x.y é ²".split(),
    *"@ @b.co . . - _ + % ( ) | $1 \\ 1 21 912 345 678 +351 (21) 4111 255. 256. 0.".split(),
    *[" "] * 12,
    *(
        "\n",
        NBSP,
        COMBINING_ACUTE,
        BOLD_B,
        ARABIC_DIGITS[:3],
        "🙂",
        "\x01",
        "\x02",
        "\x03",
        "\x04",
    ),
]


def mask_texts(spark, texts, known_names=()):
    finder = SpanFinder(names_on_file(cells(spark, known_names)))
    return evaluate_in_id_order(
        finder.find(create_text_df(spark, texts), "text"), segments.masked("segments")
    )


def random_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def test_masking_preserves_surrounding_text(spark):
    expected = {
        "Orçamento visto por Inês Faria e por Rui Paz": "Orçamento visto por [NAME] e por [NAME]",
        "Contact Rui Paz (rui@example.org, +351961234567)": "Contact [NAME] ([EMAIL], [PHONE])",
        "Mobile: +351-961-234-567\nHome: (21) 345 678 901": "Mobile: [PHONE]\nHome: [PHONE]",
        "Dear Mr Rui Paz, see Customer Support": "Dear Mr [NAME], see Customer Support",
        "write to 961234567@example.org": "write to [EMAIL]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert mask_texts(spark, list(expected)) == list(expected.values())


def test_known_names_use_leftmost_longest_whole_word_matching(spark):
    expected = {
        "ask Eva Lopes Reis, not Evaristo": "ask [NAME], not Evaristo",
        "Eva Lopes_x and eva": "[NAME] Lopes_x and eva",
        "961234567rui da costa": "[PHONE][NAME]",
        "Eva@example.org": "[EMAIL]",
    }
    assert mask_texts(spark, list(expected), KNOWN_NAMES) == list(expected.values())


def test_stop_words_have_79_unique_entries():
    assert len(set(STOP_WORDS)) == len(STOP_WORDS) == 79


@pytest.mark.parametrize("extended", [False, True])
def test_segmentation_matches_brute_force_on_random_texts(spark, extended):
    texts = random_texts(20_000)
    if extended:
        finder = SpanFinder(before=EXTENDED_RULES, after=())
        stages = bf.EXTENDED_STAGES
    else:
        finder = SpanFinder(names_on_file(cells(spark, KNOWN_NAMES)))
        stages = bf.build_stages(KNOWN_NAMES)
    result_expr = (
        f"struct({segments.masked('segments')}, {segments.located_spans('segments')})"
    )
    actual = evaluate_in_id_order(
        finder.find(create_text_df(spark, texts), "text"), result_expr
    )
    for text, (masked_text, spans) in zip(texts, actual, strict=True):
        parts = bf.split(text, stages)
        assert masked_text == bf.masked(parts)
        assert spans == [
            (*part, start, end) for start, end, part in bf.locate_spans(parts)
        ]


@pytest.mark.parametrize(
    "unit, mask",
    [
        ("a.", "a."),
        ("a", "a"),
        ("A", "A"),
        ("@", "@"),
        ("a@b.", "a@b."),
        ("12 ", "12 "),
        (" ", " "),
        ("Eva, Rui Paz a@b.co 961234567; ", "[NAME], [NAME] [EMAIL] [PHONE]; "),
    ],
)
def test_pathological_million_character_texts_are_not_truncated(spark, unit, mask):
    repeats = 1_000_000 // len(unit)
    (actual,) = mask_texts(spark, [unit * repeats + " x@example.org"], KNOWN_NAMES)
    assert actual == mask * repeats + " [EMAIL]"


def test_matches_thousands_of_names_with_shared_prefixes(spark):
    words = ["a", "an", "ana", "a.b", "a\x01b", "anabela", "é", "rui"]
    known_names = [
        " ".join(name) for n in range(1, 5) for name in product(words, repeat=n)
    ]
    text = "".join(f"{name}, anab; " for name in known_names)
    assert mask_texts(spark, [text], known_names) == [
        "[NAME], anab; " * len(known_names)
    ]
