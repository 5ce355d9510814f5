"""Mixing, quality, personal data, web addresses and the pipeline on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from demandcast.llm import mixing, personal_data, quality, url_filter
from tests.llm.conftest import prose, texts


def test_targets_share_out_what_small_sources_cannot_take():
    assert mixing.target_sizes([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.target_sizes([1000, 10, 90], [1, 2, 3]) == [800, 30, 270]
    assert mixing.target_sizes([0, 0], [1, 2]) == [0, 0] and mixing.target_sizes([], []) == []


@pytest.mark.parametrize("group_rows", [10_000, 20])
def test_mix_meets_its_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    pick = random.Random(1)
    docs = spark.createDataFrame([(i, "w " * pick.randrange(1, 400), ["a", "b", "c", "d", None][min(4, i % 9)]) for i in range(3000)],
                                 "doc_id long, text string, source string")
    found = mixing.copy_numbers(docs).toPandas()
    assert len(found) == 3000 and found.copies.between(0, 3).all()
    for _, rows in found.groupby("source", dropna=False):
        due = rows.target / rows.source_size
        assert abs((rows["size"] * rows.copies).sum() - rows.target.iloc[0]) < 50
        assert ((rows.copies - due).abs() < 1).all()
    again = mixing.copy_numbers(docs.repartition(7)).toPandas()
    assert again.set_index("doc_id").copies.sort_index().equals(found.set_index("doc_id").copies.sort_index())


@pytest.mark.parametrize("seed", range(40))
def test_last_documents_make_the_best_sum(seed):
    pick = random.Random(seed)
    sizes = [pick.choice([0, pick.randrange(1, 30), pick.randrange(1, 3000)]) for _ in range(pick.randrange(0, 11))]
    wanted = pick.random() * sum(sizes)
    sums = [sum(x for i, x in enumerate(sizes) if chosen >> i & 1) for chosen in range(2 ** len(sizes))]
    found = sum(x for x, taken in zip(sizes, mixing.nearest_choice(sizes, wanted)) if taken)
    assert abs(found - wanted) == min(abs(x - wanted) for x in sums)


def test_small_sources_come_near_their_targets(spark):
    pick, rows = random.Random(3), []
    for source in range(12):
        sizes = [pick.randrange(20, 500) for _ in range(9)]
        rows += [(100 * source + i, "w " * size, f"s{source:02}") for i, size in enumerate([*sizes, sum(sizes)])]
    found = mixing.copy_numbers(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, own in found.groupby("source"):
        share, target = int(own.target.iloc[0] // own.source_size.iloc[0]), own.target.iloc[0]
        sums = [own.source_size.iloc[0] * share + sum(x for i, x in enumerate(own["size"]) if chosen >> i & 1) for chosen in range(1024)]
        best = min(abs(x - target) for x in sums)
        assert abs((own["size"] * own.copies).sum() - target) <= best + 0.01 * target


def test_mix_of_odd_rows(with_odd_ids):
    with_odd_ids = with_odd_ids.withColumns({name: F.lit("own") for name in ("_taken", "_copies", "_copy", "id", "own_id")})
    numbers = mixing.copy_numbers(with_odd_ids)
    assert numbers.count() == len(texts()) + 3
    mixed = mixing.mix_sources(with_odd_ids)
    assert mixed.columns == with_odd_ids.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6
    assert mixing.copy_numbers(with_odd_ids.limit(0)).count() == 0


def test_classifier_tells_noise_from_prose(spark):
    def noisy(seed):
        return " ".join(word + random.Random(seed).choice(["***", "$$$"]) for word in prose(seed, 60).split())

    rows = [(i, noisy(i) if i % 3 == 0 else prose(i, 60)) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, quality int")
    found = quality.quality_scores(docs, labels).withColumn("held_out", quality.held_out()).toPandas().set_index("doc_id")
    assert len(found) == 402 and found.score.between(0, 1).all()
    test = found[found.held_out & (found.index < 400)]
    assert len(test) > 50 and (test.predicted == (test.index % 3 > 0)).mean() > 0.95
    kept = {row.doc_id for row in quality.keep_good_documents(docs, labels).collect()}
    assert kept == set(found.index[found.predicted == 1])


def test_classifier_without_labels_or_rows(with_odd_ids):
    labels = with_odd_ids.sparkSession.createDataFrame([], "doc_id long, quality int")
    assert {row.score for row in quality.quality_scores(with_odd_ids, labels).collect()} == {0.5}
    assert quality.quality_scores(with_odd_ids.limit(0), labels).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple]:
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    return sorted((m.start(), nth, kind, m.end()) for nth, kind in enumerate(PLAIN, 1) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0]))


def test_formats_match_as_plain_patterns_do(spark):
    # Made-up addresses and numbers.
    odd = ["a@b.c_d@e.f x@y.com..z@w.org a@b@c.de", "1.2.3.4.5.6.7.8 999.1.2.3.4 0001.02.3.255 1.2.3.256", None, "", "x" * 30_000, "1" * 30_000,
           "4111 1111 1111 1111-2 4111-1111-1111-1111 +4111111111111111 é 4111111111111111", "+1 (918) 555-3922 +12 +1  2 ++49 30 1234567.", "𝒳 b@c.de,"]
    docs = spark.createDataFrame(list(enumerate(odd)) + [(None, "q@w.er")], "doc_id long, text string")
    found = {row.doc_id: [tuple(x) for x in row.base] for row in personal_data.find_personal_data(docs).collect()}
    assert found == {i: plain_spans(text or "") for i, text in enumerate(odd)} | {None: plain_spans("q@w.er")}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_trusted_patterns_find_more_identifiers(spark):
    # Made-up addresses; the last one lacks its domain's ending, so no format matches it.
    rows = [(i, f"Please write mailto user{i}@mail{i}.example.org today, item {i}") for i in range(30)] + [(30, "write mailto user77@mail5 now"), (31, "page 12 of 40")]
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[31] == [] and len(found[0]) == 1
    assert [(x.kind, rows[30][1][x.start:x.end]) for x in found[30]] == [("email", "user77@mail5")]


def test_rules_and_templates_judge_addresses(spark):
    rules = [("block", "bad.org", "/ads/"), ("allow", "bad.org", "/ads/fair/"), ("block", "shop.org", "/x1/"), ("block", "shop.org", "/x2/")]
    urls = [f"http://bad.org/ads/{i}" for i in range(20)] + ["HTTP://WWW.Bad.ORG/ads/fair/?q", "http://notbad.org/ads/1", None, "none", "a://", "http://bad.org"]
    urls += [f"http://shop.org/x{i % 2 + 1}/a" for i in range(30)] + ["http://shop.org/x3/a", "http://shop.org/about"]
    found = {row.page_id: row for row in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in (0, 20, 21, 22, 23, 24, 25)] == [
        ("bad.org", "/ads/0", "bad.org/ads/", "block"), ("www.bad.org", "/ads/fair/", "bad.org/ads/fair/", "allow"),
        ("notbad.org", "/ads/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "", None, "allow")]
    # Numbered folders of this host form one template, nearly all of whose known addresses are bad.
    assert (found[56].rule, found[56].verdict, found[57].verdict) == (None, "block", "allow")


def test_labelled_addresses_block_deep_branches(spark):
    deep = "http://shop.org/a/b/c/d/"
    labelled = [(f"{deep}spam/{name}", True) for name in "abcdefghijklmno"] + [(f"{deep}news/{name}", False) for name in "abcdefghijklmnopqrstuvwxyz"]
    urls = [f"{deep}spam/a", f"{deep}spam/new", f"{deep}news/zz", f"{deep}else/x1", "http://other.org/a/b/c/d/spam/a"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [],
                                  spark.createDataFrame(labelled, "url string, bad boolean"))
    # The second one has no label, but all its siblings are bad.
    assert [row.verdict for row in found.orderBy("page_id").collect()] == ["block", "block", "allow", "allow", "allow"]
