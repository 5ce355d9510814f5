"""Fingerprints and groups of near-duplicates against direct comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from demandcast.llm import minhash, simhash
from demandcast.llm.components import connected_components
from tests.llm.conftest import prose, texts


def smallest_reachable(nodes, linked):
    """Spread the smallest name over links until nothing changes."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(1, 1), (31, 30), (30, 31)]
    random.Random(0).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 30)} | {31: 30}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_masks_leave_out_any_positions(distance):
    masks = simhash.covering_masks(distance)
    for seed in range(2000):
        changed = sum(1 << bit for bit in random.Random(seed).sample(range(64), distance))
        assert any(mask & changed == 0 for mask in masks)


def test_simhash_counts_bits_of_whole_texts():
    words = prose(1, 40).lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(38)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 38)
    assert simhash.fingerprint(prose(1, 40).upper()) % 2**64 == expected
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") % 2**64 == xxh64_intdigest("two words", 42)


@pytest.mark.parametrize("distance, at_once", [(2, 1000), (2, 1), (3, 1), (1, 1)])
def test_links_connect_all_fingerprints_within_the_distance(spark, monkeypatch, distance, at_once):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", at_once)
    pick, prints = random.Random(distance), {0}
    for _ in range(150):
        base = pick.choice([*sorted(prints), pick.getrandbits(64)])
        prints.add(base ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 5))))
    prints = sorted(prints)
    rows = [(x - 2**64 if x >> 63 else x, i) for i, x in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, head long"), distance)
    labels = dict(connected_components(links).collect())
    expected = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {i: labels.get(i, i) for i in range(len(prints))} == expected


def test_groups_of_documents(documents, with_odd_ids):
    found = {row.doc_id: row for row in simhash.near_duplicate_groups(documents).collect()}
    prints = {i: simhash.fingerprint(text or "") for i, text in texts().items()}
    expected = smallest_reachable(sorted(prints), lambda a, b: ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 2)
    assert {i: row.component_id for i, row in found.items()} == expected
    assert expected[44] == expected[45] == 3 and expected[41] == expected[42] == 40
    odd = simhash.near_duplicate_groups(with_odd_ids).collect()
    assert [row.component_id for row in odd if row.doc_id is None] == [None, None] and len(odd) == len(texts()) + 3
    kept = simhash.drop_near_duplicates(with_odd_ids)
    assert kept.columns == with_odd_ids.columns
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(expected.values()))
    assert kept.where("doc_id is null").count() == 2
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_texts_under_one_id_count_as_one_document(spark):
    rows = [(3, prose(1, 50)), (5, prose(2, 50)), (5, prose(1, 50)), (7, prose(2, 50)), (7, prose(4, 50)), (9, prose(5, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(row.doc_id, row.component_id) for row in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(3, 3), (5, 3), (7, 3), (9, 9)}
    assert sorted(row.doc_id for row in simhash.drop_near_duplicates(docs).collect()) == [3, 9]


def test_minhash_estimates_shared_shingles():
    for seed, changed in enumerate((0, 5, 40, 200)):
        words = prose(seed, 400).split()
        other = words[:400 - changed] + prose(seed + 50, changed).split()
        a, b = ({tuple(x[i:i + 5]) for i in range(396)} for x in (words, other))
        found = minhash.likeness(*(minhash.signature(minhash.shingles(" ".join(x))) for x in (words, other)))
        assert abs(found - len(a & b) / len(a | b)) < 0.15
    assert minhash.likeness(minhash.signature(minhash.shingles("")), minhash.signature(np.zeros(0, np.uint64))) == 1


def test_each_document_is_compared_with_an_edit_and_its_neighbour(documents, with_odd_ids):
    rows = {row.doc_id: row for row in minhash.compare_with_edits(documents).collect()}
    order = sorted(texts(), reverse=True)
    marks = {i: minhash.signature(minhash.shingles(text or "")) for i, text in texts().items()}
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, other = texts()[doc_id] or "", texts()[after] or ""
        half = len(text) // 2
        edited = minhash.signature(minhash.shingles(text[:len(text) - half] + other[:half]))
        row = rows[doc_id]
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), marks[doc_id].tobytes().hex(), edited.tobytes().hex())
        assert (row.near_edited, row.near_next) == (minhash.likeness(marks[doc_id], edited), minhash.likeness(marks[doc_id], marks[after]))
    assert minhash.compare_with_edits(with_odd_ids).count() == len(texts()) + 3
    assert minhash.compare_with_edits(documents.limit(0)).count() == 0


def test_search_finds_all_similar_texts(spark):
    rows = []
    for seed in range(30):
        words = prose(seed, 200).split()
        rows += [(10 * seed + i, " ".join(words[:200 - 6 * i] + prose(1000 + 10 * seed + i, 6 * i).split())) for i in range(6)]
    docs = spark.createDataFrame([*rows, (999, rows[0][1]), (1000, None), (None, "")], "doc_id long, text string")
    sets = {i: {tuple(text.lower().split()[k:k + 5]) for k in range(len(text.split()) - 4)} for i, text in rows}
    expected = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets if a % 50 == 0 for b in sets if a != b}
    found = {(row.doc_id, row.other_id): row.similarity for row in minhash.similar_documents(docs.where("doc_id % 50 = 0"), docs).collect()}
    assert found == pytest.approx({pair: value for pair, value in expected.items() if value >= 0.8}) and len(found) > 6


def test_search_tells_long_texts_apart_that_share_a_fingerprint(spark):
    words = prose(0, 5000).split()
    marks = minhash.signature(minhash.shingles(" ".join(words)))
    changed = (" ".join([*words[:i], "other", *words[i + 1:]]) for i in range(100, 5000, 100))
    near = next(text for text in changed if (minhash.signature(minhash.shingles(text)) == marks).all())
    docs = spark.createDataFrame([(1, " ".join(words)), (2, near), (3, near), (None, near), (4, prose(1, 5000))], "doc_id long, text string")
    rows = minhash.similar_documents(docs.where("doc_id in (1, 4)"), docs.where("doc_id > 1 or doc_id is null")).collect()
    assert [(row.doc_id, row.other_id, row.doc_copies, row.other_copies) for row in rows] == [(1, None, [1], [None, 2, 3])]
    assert 0.99 < rows[0].similarity < 1
