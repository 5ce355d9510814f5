"""Divergence of sources against term-by-term sums."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import source_divergence as SD
from tests.llm.conftest import texts

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def term_by_term(rows: list[tuple], min_documents: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(SMALL))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def shares(count, kept):
        total = sum(count[x] for x in kept) + 2 * len(kept)
        return {x: 1 + 10**9 * (count[x] + 2) // total for x in kept}

    found = set()
    for lang in documents:
        kept = [x for x, n in documents[lang].items() if n >= min_documents]
        own = {group: shares(count, kept) for group, count in counts.items() if group[0] == lang}
        whole = shares(sum((counts[group] for group in own), Counter()), kept)
        for group, p in own.items():
            pairs = [(-sum((p[x] - q[x]) ** 2 // (p[x] + q[x]) for x in kept), other[1].encode()) for other, q in own.items() if other != group]
            terms = [(-((p[x] - whole[x]) ** 2 // (p[x] + whole[x])), x.encode()) for x in kept if counts[group][x] and p[x] > whole[x]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(*group, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("gathered, cells", [(SD.GATHERED, SD.CELLS), (20, 30)])
def test_same_values_as_term_by_term(documents, monkeypatch, gathered, cells):
    monkeypatch.setattr(SD, "GATHERED", gathered)
    monkeypatch.setattr(SD, "CELLS", cells)
    lang = F.when(F.col("doc_id") < 8, F.lit(None)).when(F.col("doc_id") > 46, "ru").otherwise("en")
    docs = documents.withColumn("lang", lang).withColumn("value", F.lit("own")).withColumn("term", F.lit("own"))
    docs = docs.unionByName(docs.where("doc_id = 9"))
    rows = [tuple(x) for x in docs.select("lang", "source", "text").collect()]
    assert len(rows) == len(texts()) + 1
    found = SD.source_divergence(docs, min_documents=5).collect()
    assert len(found) == len({tuple(x) for x in found})
    assert {tuple(x) for x in found} == term_by_term(rows, 5)
    # The language with few documents keeps no term.
    assert {x.value for x in found if x.lang == "ru"} == {0}


def test_without_rows(documents):
    assert SD.source_divergence(documents.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, total = np.array([0, 10**13, 4 * 10**14 + 7]), 9 * 10**15 - 1
    assert SD.shares(counts, total).tolist() == [1 + 10**9 * (int(x) + 2) // total for x in counts]
