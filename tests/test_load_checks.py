"""Comparison of tables, profiles of loads and product pairs.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest

from dimflow.operators import comparison
from dimflow.operators.comparison import differing_ranges, table_differences
from dimflow.plans.baskets import PRODUCT_PAIRS_SQL, product_pairs, products_bought_together
from tests.oracle import assert_same, duck

SCHEMA = "load string, id int, a string, b string, x double, tags array<string>"
NAN = float("nan")
ROWS = [
    ("l1", 1, "a", None, 1.0, ["t"]), ("l1", 1, "a", None, 1.0, ["t"]), ("l1", 2, None, "é", NAN, None),
    ("l2", 1, "x", "y", None, [None, "t"]), ("l2", 2, "x", "y", 2.0, []), (None, None, "n", "n", 0.5, ["u"]),
]


def compared(spark, source, target) -> set[tuple]:
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (source, target)]
    return {tuple(r) for r in table_differences(*frames, ["load", "id"], ["load"]).collect()}


def test_equal_tables_have_no_differences(spark):
    assert compared(spark, ROWS, ROWS[::-1]) == set()
    assert compared(spark, [], []) == set()


@pytest.mark.parametrize("place,row,unit", [
    (0, ("l1", 1, None, "a", 1.0, ["t"]), ("l1", 1)),
    (2, ("l1", 2, None, "e", NAN, None), ("l1", 2)),
    (2, ("l1", 2, None, "é", None, None), ("l1", 2)),
    (3, ("l2", 1, "x", "y", None, ["t", None]), ("l2", 1)),
    (4, ("l2", 2, "x ", "y", 2.0, []), ("l2", 2)),
    (5, (None, None, "N", "n", 0.5, ["u"]), (None, None)),
])
def test_each_small_change_is_found(spark, place, row, unit):
    target = [*ROWS[:place], row, *ROWS[place + 1 :]]
    count = sum(r[:2] == unit for r in ROWS)
    assert compared(spark, ROWS, target) == {(*unit, count, count, "changed")}


@pytest.mark.parametrize("listed", [1000, 0])
def test_differences_equal_a_plain_count(spark, monkeypatch, listed):
    """Also where too many ranges differ to be listed in a filter."""
    monkeypatch.setattr(comparison, "MAX_LISTED_RANGES", listed)
    rng = random.Random(4)

    def rows():
        return [(f"l{rng.randrange(4)}", rng.randrange(6), rng.choice("ab"), None, 0.0, []) for _ in range(40)]

    equal = [("same", i, "a", "b", 1.0, []) for i in range(5)]
    source, target = rows() + equal, rows() + equal
    want = set()
    for unit in {r[:2] for r in source + target}:
        s, t = (collections.Counter(r[2] for r in side if r[:2] == unit) for side in (source, target))
        if s != t:
            want.add((*unit, s.total(), t.total(), "changed" if s and t else "missing" if s else "extra"))
    assert compared(spark, source, target) == want
    swapped = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert compared(spark, target, source) == {(a, b, t, s, swapped[d]) for a, b, s, t, d in want}
    frames = [spark.createDataFrame(side, SCHEMA) for side in (source, target)]
    assert "same" not in {r[0] for r in differing_ranges(*frames, ["load"]).collect()}


def test_tables_with_other_columns_are_refused(spark):
    with pytest.raises(ValueError, match="differ in columns"):
        table_differences(spark.range(1), spark.range(1).toDF("other"), ["id"], ["id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_pairs_equal_their_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(products_bought_together(spark, source), duck(source), PRODUCT_PAIRS_SQL)


def test_lift_of_products(spark):
    lines = [(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (4, 9), (4, None)]
    found = [tuple(r) for r in product_pairs(spark.createDataFrame(lines, "SalesOrderID long, ProductID long")).collect()]
    assert found == [(7, 8, 2, 3, 2, pytest.approx(2 * 4 / (3 * 2)))]
