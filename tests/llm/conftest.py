"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    """(doc_id, text) or (doc_id, text, source) as a documents table."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


@pytest.fixture(scope="session")
def documents(spark):
    return lambda rows: make_documents(spark, rows)


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, null and repeated ids, repeated rows, white space only, and a long text."""
    dice = random.Random(1)
    words = ["".join(dice.choices("aeioustrn", k=dice.randint(1, 9))) for _ in range(400)]
    rows = [(i, " ".join(dice.choices(words, k=dice.randint(1, 120))) + ".") for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t\n"), (None, "no id here at all, not one"), (None, None), (7, "again seven")]
    rows += [(103, " ".join(dice.choices(words, k=30_000))), (104, "É été | a|b, c. <|x 12,3"), rows[3], rows[3]]
    return rows
