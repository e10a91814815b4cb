"""Small documents with every odd case, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_lines int, score string, topic string"
BOILERPLATE = "  All rights of this made-up notice are RESERVED by nobody\t"


def _prose(rng: random.Random, n: int, words: str) -> str:
    return " ".join(rng.choice(words.split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(7)
    out = []
    for i in range(120):
        lang, words = (("en", "the cat with house where"), ("de", "und straße nicht über schön"))[i % 2]
        text = _prose(rng, rng.choice([3, 40, 120]), words)
        if i % 3 == 0:
            text = f"{text}\n{BOILERPLATE if i % 2 else BOILERPLATE.lower()}\nend {i}"
        out.append((i, text, lang, f"s{i % 4}", len(text), 0, "x", "y"))
    base = out[2][1] if len(out[2][1].split()) > 30 else _prose(rng, 120, "one two three four")
    copies = [base, base.upper(), base + " tail"]  # exact, in capitals, and near copies
    words = base.split()
    copies += [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (5, 20)]
    odd = [None, "", " \n\t\n", "one", "two words", "two words", "ünïcode — ✓", "a\x00b\nc", _prose(rng, 20_000, "long very text")]
    for text in copies + odd:
        out.append((len(out), text, None if text in (None, "one") else "en", None, None, None, None, None))
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
