"""Similar names, and estimates for items that were never sold."""

from __future__ import annotations

import random

from demandcast.operators import name_search
from demandcast.plans.new_items import estimate_launches
from demandcast.sources.tables import SCHEMAS, Tables


def similarity(a: str, b: str) -> float:
    """By the table of common lengths of all beginnings."""
    row = [0] * (len(b) + 1)
    for char in a:
        before, row = row, [0]
        for j, other in enumerate(b, 1):
            row.append(before[j - 1] + 1 if char == other else max(before[j], row[-1]))
    return 200.0 * row[-1] / (len(a) + len(b)) if a or b else 100.0


def test_same_names_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(name_search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(name_search, "NAME_BLOCK", 25)
    draw = random.Random(3)
    names = [(i, "".join(draw.choice("abcé 🎲") for _ in range(draw.randint(0, 12)))) for i in range(90)]
    asked = [(1000 + i, name) for i, (_, name) in enumerate(names[:7])] + [(2000, ""), (2001, "zzz")]
    schema = "id bigint, name string"
    found = name_search.most_similar(spark.createDataFrame(asked, schema), spark.createDataFrame(names, schema), 3)
    expected = set()
    for i, name in asked:
        best = sorted((-similarity(name, other), j) for j, other in names)[:3]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(x) for x in found.collect()} == expected


def test_estimates_rest_on_the_first_month_of_similar_titles(spark):
    rows = {
        "item_catalog": [("  RED  Moon 2", 1, 1), ("red moon", 2, 1), ("red moon 3", 3, 1), ("blue sun", 4, 1)],
        "forecast_grid": [(0, 5, 1), (1, 6, 1), (2, 5, 2), (3, 5, 99)],
        # Item 3 was there from the start; item 2 sells 4 and 2 units in two shops in its first month.
        "sales_train": [(None, p, shop, item, 1.0, float(n), None) for p, shop, item, n in
                        [(0, 5, 3, 9), (1, 5, 2, 3), (1, 5, 2, 1), (1, 6, 2, 2), (2, 5, 2, 50), (4, 5, 4, 1)]],
    }
    t = Tables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})
    found = {x["rank"]: x for x in estimate_launches(t).collect()}
    assert [(x.item_id, x.similar_item_id, x.launch_units, x.expected_units) for _, x in sorted(found.items())] == [(1, 2, 3.0, 2.0), (1, 4, 1.0, 2.0)]
    assert found[1].similarity == similarity("red moon 2", "red moon")
