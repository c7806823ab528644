from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from dimflow.operators.joins import lookup_join, right_merge, self_join, sized_broadcast
from tests.oracle import plan_text


def _null_last(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def test_right_merge_null_keys_match_and_clashes_are_suffixed(spark):
    left = spark.createDataFrame([(1, 10, "l1"), (None, 11, "lnull"), (1, 12, "l1b"), (5, 13, "gone")],
                                 "k bigint, index bigint, lv string")
    right = spark.createDataFrame([(1, 20, "r1"), (None, 21, "rnull"), (7, 22, "r7")],
                                  "k bigint, index bigint, rv string")
    out = right_merge(left, right, "k")
    assert out.columns == ["k", "index_x", "lv", "index_y", "rv"]
    rows = sorted((tuple(r) for r in out.collect()), key=_null_last)
    assert rows == sorted([
        (1, 10, "l1", 20, "r1"), (1, 12, "l1b", 20, "r1"),
        (None, 11, "lnull", 21, "rnull"),
        (7, None, None, 22, "r7"),
    ], key=_null_last)


def test_right_merge_empty_left(spark):
    left = spark.createDataFrame([], "k bigint, a int")
    right = spark.createDataFrame([(1, "x")], "k bigint, b string")
    assert [tuple(r) for r in right_merge(left, right, "k").collect()] == [(1, None, "x")]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), max_size=8),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), max_size=8),
)
def test_right_merge_matches_pandas(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "k bigint, a bigint")
    right = spark.createDataFrame(right_rows, "k bigint, b bigint")
    got = sorted(
        (tuple(r) for r in right_merge(left, right, "k").collect()),
        key=lambda t: tuple((x is None, x or 0) for x in t),
    )
    lp = pd.DataFrame(left_rows, columns=["k", "a"], dtype="Int64")
    rp = pd.DataFrame(right_rows, columns=["k", "b"], dtype="Int64")
    merged = pd.merge(lp, rp, on="k", how="right")
    want = sorted(
        (tuple(None if pd.isna(v) else int(v) for v in row) for row in merged[["k", "a", "b"]].itertuples(index=False)),
        key=lambda t: tuple((x is None, x or 0) for x in t),
    )
    assert got == want


def test_self_join_gives_k_squared_pairs_and_skips_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (2, 3), (None, 4), (None, 5)], "p bigint, i bigint")
    out = self_join(df, "p", {"i": "li"}, {"i": "ri"})
    assert out.count() == 9 + 1


def test_lookup_join_drops_unmatched_and_multiplies_repeats(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "k bigint, v string")
    out = lookup_join(fact, dim, "k", "k", ["v"])
    assert sorted(r.v for r in out.collect()) == ["a", "b"]


def test_sized_broadcast_only_for_small_sides(spark):
    dim = spark.range(10)
    fact = spark.range(100)
    small = fact.join(sized_broadcast(dim, 10), "id")
    assert "BroadcastHashJoin" in plan_text(small)
    assert sized_broadcast(dim, 9) is dim


def test_size_probes_in_one_job(spark):
    from dimflow.operators.joins import provably_small_all

    got = provably_small_all({"a": spark.range(5), "b": spark.range(50), "c": spark.range(0)}, 10)
    assert got == {"a": True, "b": False, "c": True}
    assert provably_small_all({"a": spark.range(5)}, None) == {"a": False}


def test_command_line_writes_a_job_result(spark, sf001, tmp_path):
    from dimflow.__main__ import main

    out = str(tmp_path / "report")
    assert main(["order-totals", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/order_lines.parquet").select("SalesOrderID").distinct().count()


def test_salted_right_merge_equals_the_plain_one(spark):
    left = spark.createDataFrame(
        [(1, i) for i in range(30)] + [(None, 100), (None, 101), (2, 7)], "k bigint, a bigint"
    )
    right = spark.createDataFrame(
        [(1, 10), (1, 11), (None, 12), (None, 13), (None, 14), (3, 15)], "k bigint, b bigint"
    )
    plain = right_merge(left, right, "k", max_broadcast_rows=1000)
    salted = right_merge(left, right, "k", max_broadcast_rows=1, rows_per_task=2)
    assert "xxhash64" in plan_text(salted)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert plain.count() == 30 * 2 + 2 * 3 + 1


def test_two_sided_salting_equals_the_plain_join(spark):
    from dimflow.operators.joins import skew_safe_join

    # key 1 is hot in the fact, key 2 hot in the side, key 3 hot in both,
    # key 4 unmatched, NULL keys on both sides
    fact = spark.createDataFrame(
        [(1, i) for i in range(12)] + [(2, 100), (2, 101)] + [(3, 200 + i) for i in range(6)]
        + [(4, 300), (None, 400)], "k bigint, a bigint")
    side = spark.createDataFrame(
        [(1, 0)] + [(2, j) for j in range(9)] + [(3, 50 + j) for j in range(5)] + [(None, 99)],
        "k bigint, b bigint")
    for how in ("inner", "left"):
        for null_safe in (False, True):
            cond = fact["k"].eqNullSafe(side["k"]) if null_safe else fact["k"] == side["k"]
            plain = fact.join(side, cond, how).select(fact["k"], "a", "b")
            salted = skew_safe_join(fact, side.withColumnRenamed("k", "sk"), "k", "sk", max_broadcast_rows=1,
                                    rows_per_task=3, how=how, null_safe=null_safe).select("k", "a", "b")
            assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0, (how, null_safe)


def test_command_line_never_replaces_existing_output(spark, sf001, tmp_path):
    from dimflow.__main__ import main

    out = tmp_path / "existing"
    out.mkdir()
    (out / "keep.txt").write_text("not ours")
    with pytest.raises(Exception):
        main(["order-totals", sf001, "--out", str(out)])
    assert (out / "keep.txt").read_text() == "not ours"
    with pytest.raises(SystemExit):
        main(["no-such-job", sf001])
