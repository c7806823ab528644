"""Broken files, odd names and values, and joins that must hold at scale."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dimflow.functions.casts import digits_key, lenient_bigint
from dimflow.operators import documents, joins
from dimflow.operators.star import Dimensions
from dimflow.plans import customers, sales_stream
from dimflow.streaming import orders
from dimflow.warehouse.catalog import new_run_database


def test_size_check_sums_in_tasks_and_counts_bytes(spark, monkeypatch):
    frame = spark.range(0, 1000, 1, 8).select("id", F.lit("x" * 100).alias("wide"))
    plan = joins.measured_size(frame)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "Limit" not in plan
    assert joins.provably_small(frame) and not joins.provably_small(frame, 999)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    assert not joins.provably_small(frame)


def test_every_hot_key_is_found(spark):
    frame = spark.range(3000).select((F.col("id") % 300).alias("k"))
    assert joins.hot_keys(frame, "k", rows_per_task=10).count() == 300


def test_self_join_splits_hot_keys(spark):
    frame = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 1), (None, 1)], "k int, v int")
    wanted = {"v": "a"}, {"v": "b"}
    split = joins.self_join(frame, "k", *wanted, max_broadcast_rows=0, rows_per_task=7)
    assert sorted(map(tuple, split.collect())) == sorted([(1, a, b) for a in range(30) for b in range(30)] + [(2, 1, 1)])


def test_quarantine_of_each_run_stays_readable(spark, sf001):
    first = customers.load_customer_dimension_with_quarantine(spark, sf001)
    customers.load_customer_dimension_with_quarantine(spark, sf001)
    assert first.count() > 0


def test_casts_refuse_line_breaks(spark):
    row = spark.range(1).select(lenient_bigint(F.lit("123\n")), digits_key(F.lit("5\n")), lenient_bigint(F.lit(" -7 "))).first()
    assert tuple(row) == (None, None, -7)


def test_none_in_document_conditions(spark):
    docs = spark.createDataFrame(
        [(1, "Mr.", ["a"], (1, 2)), (2, None, None, None), (3, "Ms.", [None], (3, None)), (4, "Dr.", [], (5, 6))],
        "id int, Title string, tags array<string>, p struct<x: int, y: int>",
    )

    def ids(condition):
        return [r["id"] for r in documents.find(docs, condition, {"id": 1}).orderBy("id").collect()]

    assert ids({"Title": {"$nin": [None, "Mr."]}}) == [3, 4] and ids({"Title": {"$in": [None, "Mr."]}}) == [1, 2]
    assert ids({"tags": None}) == [2, 3] and ids({"tags": {"$ne": None}}) == [1, 4]
    assert ids({"Title": {"$nin": ["Mr."]}}) == [2, 3, 4] and ids({"tags": {"$in": ["a", None]}}) == [1, 2, 3]
    kept = documents.project(docs, {"p.x": 0, "tags": 0})
    assert kept.columns == ["id", "Title", "p"] and kept.schema["p"].dataType.names == ["y"]


def test_stream_starts_empty_and_sets_broken_files_apart(spark, tmp_path):
    """Landed files made up for the test: one with odd characters in its name, one cut off."""
    landing = tmp_path / "landing"
    landing.mkdir()
    layout = sales_stream.StreamLayout(new_run_database(spark, "edges"), str(landing), str(tmp_path / "checkpoints"))
    day = spark.createDataFrame([(dt.date(2024, 1, 1), "January", "Monday", 1, 2024)], "Date date, MonthName string, WeekDayName string, Day int, Year int")
    customer = spark.createDataFrame([(1, "A", "B")], "CustomerID long, FirstName string, LastName string")
    address = spark.createDataFrame([("1", "s", None, "c", "p", "0")], "AddressID string, AddressLine1 string, AddressLine2 string, City string, StateProvince string, PostalCode string")
    dims = Dimensions(customer, address, spark.createDataFrame([(1, "n")], "ProductID long, ProductNumber string"), day)
    assert sales_stream.streaming_sales_report(spark, layout, dims).count() == 0
    stamp = "2024-01-01T00:00:00"
    record = {"SalesOrderDetailID": 1, "CustomerID": 1, "ShipToAddressID": 1, "BillToAddressID": 1, "ProductID": 1,
              "OrderDate": stamp, "DueDate": stamp, "ShipDate": stamp}
    (landing / "new orders+1%.json").write_text(json.dumps([record]))
    (landing / "cut.json").write_text(json.dumps([record, record])[:-20])
    assert sales_stream.streaming_sales_report(spark, layout, dims).count() == 1
    bronze = spark.table(layout.bronze)
    assert "Comment" in bronze.columns
    assert [r["source_file"].rsplit("/", 1)[1] for r in bronze.collect()] == ["new orders+1%.json"]
    assert [r["source_file"].rsplit("/", 1)[1] for r in spark.table(layout.quarantine).collect()] == ["cut.json"]
    (landing / "nothing[1].json").write_text("[]")
    first = sales_stream.deliveries(spark, layout, str(landing)).checkpoint()
    (landing / "redelivered").mkdir()
    (landing / "redelivered" / "cut.json").write_text(json.dumps([record, record]))
    for _ in range(2):
        sales_stream.run_bronze(spark, layout)
    recovered = sales_stream.landing_recovery(spark, layout, first, str(landing)).collect()
    assert sorted(map(tuple, recovered)) == [("cut.json", True, 0, 2), ("new orders+1%.json", False, 1, 1)]
    manifest = {r["batch_file"]: r["records"] for r in orders.landing_manifest(spark, str(landing), str(landing)).collect()}
    assert manifest["new orders+1%.json"] == 1
