"""Small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

WORDS = "the of river stone light over under green quiet market winter letter garden window travel simple paper music north glass".split()


def prose(seed: int, n: int) -> str:
    """Words in random order, with sentence marks; made up for the tests."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) + str(pick.randrange(40) or "") for _ in range(n))


def texts() -> dict[int, str | None]:
    shared = prose(500, 60)
    found = {i: prose(i, 5 + 7 * i % 90) for i in range(40)}
    found |= {40: None, 41: "", 42: "   ", 43: "One", 44: found[3], 45: found[3], 46: prose(46, 30) + " " + shared + " end",
              47: shared + "\n" + prose(47, 20), 48: "É́ 漢字 x▁y  z ", 49: prose(49, 6000), 50: shared.upper()}
    return found


@pytest.fixture(scope="session")
def documents(spark):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", len(text or "")) for i, text in texts().items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return frame.select("*", *[F.lit("own").alias(x) for x in ("row", "block", "hashes", "lead", "part", "fingerprint", "score", "size", "copies")])


@pytest.fixture(scope="session")
def with_odd_ids(documents):
    """Also a repeated row and documents without an id."""
    return documents.unionByName(documents.where("doc_id = 5")).unionByName(
        documents.where("doc_id in (6, 41)").withColumn("doc_id", F.lit(None).cast("long")))
