"""Benchmark passages and passages of earlier documents, against plain searches for every window."""

from __future__ import annotations

import re

import pytest

from demandcast.llm import decontamination, repeated_passages
from tests.llm.conftest import prose, texts


def plain_hits(words, items, window):
    hit, found = set(), set()
    for item, wanted in items.items():
        n = min(window, len(wanted))
        windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return hit, sorted(found)


@pytest.fixture(scope="module")
def benchmark_items():
    return {"10": prose(500, 60)[40:300], "9": prose(7, 30), "short": "Winter, market", "none": None, "marks": "...", "twice": prose(7, 30)}


@pytest.mark.parametrize("words_a_pass", [10**6, 20])
def test_passages_of_benchmark_items(spark, documents, benchmark_items, monkeypatch, words_a_pass):
    monkeypatch.setattr(decontamination, "WORDS_A_PASS", words_a_pass)
    items = spark.createDataFrame(list(benchmark_items.items()), "item_id string, text string")
    wanted = {item: decontamination.words_of(text) for item, text in benchmark_items.items()}
    found = decontamination.find_passages(documents, items).collect()
    assert len(found) == len(texts())
    for row in found:
        words = decontamination.words_of(texts()[row.doc_id])
        hit, which = plain_hits(words, wanted, decontamination.WINDOW)
        assert (row.n_words, {i for a, b in row.spans for i in range(a, b)}, sorted(row["items"])) == (len(words), hit, which)


@pytest.mark.parametrize("words_a_pass", [10**6, 20])
def test_decontamination_does_not_depend_on_passes(spark, monkeypatch, words_a_pass):
    monkeypatch.setattr(decontamination, "WORDS_A_PASS", words_a_pass)
    first, second, own = ([f"{name}{i}" for i in range(40)] for name in ("first", "second", "own"))
    items = {"a": first[:30], "b": second[:15], "c": second[8:20], "d": second[20:32]}
    docs = {1: own[:20] + first[:15] + own[20:] + second[:15], 2: own[:10] + first[:15] + own[10:20] + second[:15], 3: own[:20] + second[:32] + own[20:]}
    found = decontamination.decontaminate(
        spark.createDataFrame([(i, " ".join(words), 0) for i, words in docs.items()], "doc_id long, text string, n_chars long"),
        spark.createDataFrame([(item, " ".join(words)) for item, words in items.items()], "item_id string, text string"))
    # Document 2 has 30 % of its words in each of two items; passages in document 3 overlap and touch.
    assert {row.doc_id: row.text.split() for row in found.collect()} == {1: own, 3: own}
    assert {row.n_chars - len(row.text) for row in found.collect()} == {0}
    assert found.columns == ["doc_id", "text", "n_chars"]


@pytest.mark.parametrize("words_a_pass", [10**6, 20])
def test_decontamination_cuts_passages_and_keeps_clean_documents(spark, documents, monkeypatch, words_a_pass):
    monkeypatch.setattr(decontamination, "WORDS_A_PASS", words_a_pass)
    passage = prose(900, 20)
    item = spark.createDataFrame([("a", passage)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"Before it. {passage} After it " + prose(901, 40), 7), (2, passage + " more", 7), (3, None, 7), (4, "Clean  text", 7)],
                                 "doc_id long, text string, n_chars long")
    found = {row.doc_id: row for row in decontamination.decontaminate(docs, item).collect()}
    assert sorted(found) == [1, 3, 4]
    assert not decontamination.find_passages(decontamination.decontaminate(docs, item), item).where("size(spans) > 0").count()
    assert found[1].text.startswith("Before it. ") and found[1].text.endswith(" After it " + prose(901, 40))
    assert found[1].n_chars == len(found[1].text)
    assert (found[3].text, found[4].text, found[4].n_chars) == (None, "Clean  text", 7)
    assert decontamination.decontaminate(documents, item.limit(0)).exceptAll(documents).count() == 0


@pytest.mark.parametrize("window", [3, 13])
def test_words_of_earlier_documents_go(documents, window):
    words = {i: re.findall("[^\x20\x09-\x0D]+", text or "") for i, text in sorted(texts().items())}
    first: dict = {}
    for doc_id, found in words.items():
        for i in range(len(found) - window + 1):
            first.setdefault(tuple(found[i:i + window]), doc_id)
    rows = repeated_passages.remove_repeated_passages(documents, window).collect()
    assert len(rows) == len(words)
    for row in rows:
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < row.doc_id for j in range(i, i + window)}
        assert row.kept_text == " ".join(x for i, x in enumerate(own) if i not in gone)
        assert {i for a, b in row.spans for i in range(a, b)} == gone


def test_repeated_passages_with_odd_ids(with_odd_ids):
    rows = repeated_passages.remove_repeated_passages(with_odd_ids).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(texts()) + 3
    # Document 6 has a copy without an id, which comes first.
    assert found[6].spans and not found[5].spans
    assert repeated_passages.remove_repeated_passages(with_odd_ids.limit(0)).count() == 0
