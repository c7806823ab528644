from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from dimflow.functions.collation import collated_groups
from dimflow.operators.documents import find
from dimflow.operators.keys import (
    KeyViolation,
    check_primary_key,
    fill_missing_keys,
    key_checked_append,
    repeated_or_null_keys,
    split_by_key,
)
from dimflow.operators.ordering import number_rows, top_k
from dimflow.operators.reports import order_totals
from dimflow.warehouse.catalog import new_run_database, qualified, save_table

DOC_DDL = "CustomerID bigint, Title string, tags array<string>, profile struct<segment:string,loyalty_tier:int>"


def docs(spark):
    rows = [
        (1, "Mr.", ["vip"], ("reseller", 3)),
        (2, None, None, ("corporate", 5)),
        (3, "Ms.", ["bulk", None], None),
        (4, "Mr.", [], ("retail", None)),
        (5, "Dr.", [None, "x"], ("retail", 4)),
        (5, "Dr.", [None, "x"], ("retail", 4)),
    ]
    return spark.createDataFrame(rows, DOC_DDL)


def ids(df):
    return sorted(r.CustomerID for r in df.collect())


def test_conditions_treat_missing_as_mongo_does(spark):
    d = docs(spark)
    assert ids(find(d, {"profile.loyalty_tier": {"$gte": 3}, "Title": {"$ne": "Mr."}})) == [2, 5, 5]
    assert ids(find(d, {"tags": {"$nin": ["vip", "bulk"]}})) == [2, 4, 5, 5]
    assert ids(find(d, {"tags": "vip"})) == [1]
    assert ids(find(d, {"$or": [{"profile.segment": {"$in": ["corporate"]}}, {"tags": "x"}]})) == [2, 5, 5]
    assert ids(find(d, {"$and": [{"CustomerID": {"$gt": 1}}, {"CustomerID": {"$lt": 4}}]})) == [2, 3]
    # equality with null matches a missing or NULL field, as in document databases
    assert ids(find(d, {"Title": None})) == [2]
    assert ids(find(d, {"Title": {"$ne": None}})) == [1, 3, 4, 5, 5]


def test_unsupported_operator_raises(spark):
    with pytest.raises(ValueError):
        find(docs(spark), {"CustomerID": {"$regex": "1"}})
    with pytest.raises(ValueError):
        find(docs(spark), {"$where": "x"})


def test_projection_and_sort_each_apply_alone(spark):
    d = docs(spark)
    assert find(d, projection={"tags": 0, "profile": 0}).columns == ["CustomerID", "Title"]
    only_sorted = find(d, sort=[("Title", 1), ("CustomerID", -1)])
    assert [(r.position, r.CustomerID) for r in only_sorted.collect()] == [
        (1, 2), (2, 5), (3, 5), (4, 4), (5, 1), (6, 3)
    ]
    renamed = find(d, {"CustomerID": 1}, {"CustomerID": 1, "profile.segment": "segment"})
    assert renamed.columns == ["CustomerID", "segment"] and renamed.first().segment == "reseller"
    with pytest.raises(ValueError):
        find(d, projection={"CustomerID": 1, "tags": 0})


def test_number_rows_matches_a_sort_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, id int").repartition(13)
    numbered = number_rows(df, [F.col("score").desc(), F.col("id").asc()])
    got = [(r.position, r.score, r.id) for r in numbered.collect()]
    want = [(i + 1, s, k) for i, (s, k) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))]
    assert sorted(got) == want


def test_top_k_keeps_k_in_total_order(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(50)], "c int, id int")
    out = top_k(df, [F.col("c").desc(), F.col("id").asc()], 3).collect()
    assert [(r.position, r.c, r.id) for r in out] == [(1, 4, 4), (2, 4, 9), (3, 4, 14)]


def test_sums_skip_nulls_and_all_null_group_is_null(spark):
    df = spark.createDataFrame(
        [(1, 2, "1.50"), (1, None, None), (2, None, None)], "SalesOrderID bigint, OrderQty smallint, LineTotal string"
    ).withColumn("LineTotal", F.col("LineTotal").cast("decimal(18,2)"))
    got = {r.SalesOrderID: (r.total_qty, r.total_amount) for r in order_totals(df).collect()}
    assert got[1][0] == 2 and str(got[1][1]) == "1.50"
    assert got[2] == (None, None)


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    report = {r.k: r.rows for r in repeated_or_null_keys(df, "k").collect()}
    assert report == {1: 2, None: 2}
    with pytest.raises(KeyViolation):
        check_primary_key(df, "k")
    assert check_primary_key(spark.createDataFrame([(1,), (2,)], "k bigint"), "k").count() == 0
    passing, failing = split_by_key(df, "k")
    assert ids_of(passing, "k") == [2]
    assert sorted(r.reason for r in failing.collect()) == ["null key", "null key", "repeated key", "repeated key"]


def ids_of(df, col):
    return sorted(r[col] for r in df.collect())


def test_fill_missing_keys_after_largest_with_zero_valid(spark):
    df = spark.createDataFrame([(0, "z"), (None, "b"), (5, "y"), (None, "a"), (None, None)], "k bigint, name string")
    out = sorted((r.name or "", r.k) for r in fill_missing_keys(df, "k", [F.col("name").asc_nulls_first()]).collect())
    assert out == [("", 6), ("a", 7), ("b", 8), ("y", 5), ("z", 0)]
    all_null = spark.createDataFrame([(None, "a"), (None, "b")], "k bigint, name string")
    assert sorted(r.k for r in fill_missing_keys(all_null, "k", [F.col("name").asc()]).collect()) == [1, 2]


def test_key_checked_append_refuses_existing_null_and_repeated(spark):
    database = new_run_database(spark, "keys_test")
    save_table(spark.createDataFrame([(2, "old")], "k bigint, v string"), database, "dim")
    incoming = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")], "k bigint, v string")
    refused = {(r.k, r.reason) for r in key_checked_append(database, "dim", incoming, "k").collect()}
    assert refused == {(2, "existing key"), (None, "null key"), (3, "repeated key")}
    assert sorted(tuple(r) for r in spark.table(qualified(database, "dim")).collect()) == [(1, "a"), (2, "old")]


def test_collation_groups_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame(
        [("Núñez", 1), ("nunez", 2), ("NUNEZ", 2), ("nunez ", 3), (None, 4), (None, None)], "name string, id bigint"
    )
    got = sorted((r.last_name or "", r.documents, r.customers) for r in collated_groups(df, "name", "id", "last_name").collect())
    assert got == [("", 2, 1), ("NUNEZ", 3, 2), ("nunez ", 1, 1)]


def test_scalar_conditions_reach_the_parquet_scan(spark, tmp_path):
    from tests.oracle import plan_text

    path = str(tmp_path / "docs.parquet")
    docs(spark).write.parquet(path)
    found = find(spark.read.parquet(path), {"profile.loyalty_tier": {"$gte": 3}, "Title": {"$ne": "Mr."}})
    plan = plan_text(found)
    assert "GreaterThanOrEqual(profile.loyalty_tier,3)" in plan
    assert "Or(IsNull(Title),Not(EqualTo(Title,Mr.)))" in plan
    assert ids(found) == [2, 5, 5]


def test_number_rows_spreads_a_large_group_of_copies(spark):
    from tests.oracle import plan_text

    rows = [(1, "same")] * 500 + [(i % 7, f"r{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "score int, label string").repartition(9)
    numbered = number_rows(df, [F.col("score").desc(), F.col("label").asc()])
    got = sorted((r.position, r.score, r.label) for r in numbered.collect())
    want = [(i + 1, s, t) for i, (s, t) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert got == want
    assert "Window" in plan_text(numbered) and "SinglePartition" not in plan_text(numbered)


def test_number_rows_fast_path_for_distinct_rows(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 9), i) for i in range(1000)]
    df = spark.createDataFrame(rows, "score int, id int").repartition(5)
    order = [F.col("score").desc(), F.col("id").asc()]
    fast = sorted((r.position, r.score, r.id) for r in number_rows(df, order, rows_unique=True).collect())
    general = sorted((r.position, r.score, r.id) for r in number_rows(df, order).collect())
    assert fast == general == [(i + 1, s, k) for i, (s, k) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))]
