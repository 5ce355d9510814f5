"""Cleaning jobs agree with their DuckDB statements and with worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandcast.functions.similarity import lcs_length, similarity

def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_similarity_examples(spark):
    pairs = [("abcde", "abcdx"), ("ab", "ba"), ("", ""), ("", "x"), ("Café — ™", "cafe - tm"),
             ("a😀b", "a😀c"), ("  doubled  spaces", "doubled spaces")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(lcs_length(F.col("a"), F.col("b")).alias("l"),
                    similarity(F.col("a"), F.col("b")).alias("s")).collect()
    for (a, b), row in zip(pairs, got):
        assert row.l == _lcs(a, b)
        expected = 100.0 if not a and not b else 200.0 * _lcs(a, b) / (len(a) + len(b))
        assert row.s == pytest.approx(expected)
    assert got[0].s == pytest.approx(80.0)
    assert got[1].s == pytest.approx(50.0)


def test_pruned_matches_equal_all_pairs(spark):
    from demandcast.operators.matching import best_matches

    names = ["abcde", "abcdx", "abcd", "xbcde", "ab", "ba", "", "", "zzzz", "ABCDE", "abcdex"]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    got = {r.id_1: (r.id_2, r.similarity) for r in best_matches(df, "id", "name", 80).collect()}
    expected = {}
    for i, a in enumerate(names):
        best = None
        for j in range(i + 1, len(names)):
            b = names[j]
            s = 100.0 if not a and not b else 200.0 * _lcs(a, b) / (len(a) + len(b))
            if best is None or s > best[1]:
                best = (j, s)
        if best and best[1] >= 80:
            expected[i] = best
    assert got.keys() == expected.keys()
    for k, (j, s) in expected.items():
        assert got[k][0] == j and got[k][1] == pytest.approx(s)


def test_decisions_stop_and_overwrite(spark):
    from demandcast.operators.matching import match_decisions

    # Made-up shop names and verdicts for the test.
    shops = spark.createDataFrame([("aaaa", 0), ("aaab", 1), ("aabb", 2), ("zzzz", 3), ("aaaa x", 4)],
                                  "shop_name string, shop_id long")
    verdicts = spark.createDataFrame([(0, 1, 2), (0, 4, 1), (1, 2, 4), (2, 3, 1)],
                                     "id_1 long, id_2 long, choice int")
    got = {r.wrong_id: r.right_id for r in match_decisions(verdicts, shops).collect()}
    # Order: (0,1) 75, (0,4) 80 -> (0,4) first, then (0,1), then (1,2) stop.
    assert got == {4: 0, 0: 1}


def test_chains_are_rejected(spark):
    from demandcast.operators.matching import MappingChainError, fixed_mapping, rekey_dimension

    shops = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "shop_name string, shop_id long")
    with pytest.raises(MappingChainError):
        rekey_dimension(shops, fixed_mapping(spark, {0: 1, 1: 2})).collect()


def test_csv_exports_read_like_parquet(spark, sf0001, tmp_path):
    from demandcast.sources.tables import SCHEMAS, load_tables

    folder = str(tmp_path / "csv")
    parquet = load_tables(spark, sf0001)
    for name in SCHEMAS:
        frame = getattr(parquet, name)
        if name == "sales_train":
            # Older exports have no landing-time column.
            frame = frame.drop("loaded_at")
        # Exports double embedded quotes (RFC 4180), as pandas writes them.
        (frame.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{name}.csv"))
    from_csv = load_tables(spark, folder)
    for name in SCHEMAS:
        want = getattr(parquet, name)
        got = getattr(from_csv, name)
        assert got.schema == want.schema
        if name == "sales_train":
            assert got.where("loaded_at IS NOT NULL").count() == 0
            want, got = want.drop("loaded_at"), got.drop("loaded_at")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
