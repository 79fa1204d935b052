"""Small documents, made up for the tests, that hold the cases operators must survive."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, _row string, text_sha256 string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "van", "sur") for b in ("da", "nel", "po", "rist", "um", "ex", "i")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for i in places:
        words[i] = f"new{i}"
    return " ".join(words)


def odd_documents() -> list[tuple]:
    """Nulls, blanks, copies, near copies, shared passages, a long text and a repeated row."""
    base, passage = prose(1, 80), prose(2, 20)
    texts = [
        (1, base), (2, base), (3, base.upper()), (4, edited(base, [40])), (5, edited(base, [10, 60])), (6, edited(base, [0, 20, 40, 60])),
        (7, None), (8, ""), (9, " \t\n "), (10, "one"), (11, "one"), (12, "One two three four five"), (13, "one two three four five six"),
        (14, prose(3, 30) + "\n" + passage), (15, passage + "\r\n" + prose(4, 30)), (16, "x " * 40), (17, "x " * 50),
        (18, prose(5, 20_000)), (19, "été ÉTÉ naïve \U0001f600 ▁ \0"), (20, "été ÉTÉ naïve \U0001f600 ▁ \0"),
        (21, prose(6, 12)), (21, prose(6, 12)), (21, prose(7, 12)), (None, base), (None, "alone here"),
        (None, edited(base, [30])),
    ]
    return [(i, t, None if k % 5 == 0 else "aa" if k % 2 else "bb", None if k % 7 == 0 else f"s{k % 3}", k, 99, "r", "h") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
