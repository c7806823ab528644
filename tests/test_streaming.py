from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

from dimflow.functions.dates import date_dimension
from dimflow.operators.star import Dimensions, star_fact
from dimflow.plans.sales_stream import StreamLayout, run_bronze, run_order_streams, run_silver
from dimflow.streaming.orders import (
    append_to_table,
    declared_order_schema,
    drain,
    infer_order_schema,
    landing_manifest,
    read_landed_orders,
    rows_per_file,
    table_stream,
    tracked_schema,
)
from dimflow.warehouse.catalog import new_run_database, save_table


def record(detail, customer=1, day=5, comment=None, qty=2):
    """A made-up order record for the test."""
    ts = f"2023-03-{day:02d}T23:59:59.999999"
    rec = {
        "SalesOrderDetailID": detail, "SalesOrderID": 100 + detail, "RevisionNumber": 1, "OrderDate": ts,
        "DueDate": ts, "ShipDate": ts, "Status": 5, "OnlineOrderFlag": True, "SalesOrderNumber": f"SO{detail}",
        "AccountNumber": "AC", "CustomerID": customer, "ShipToAddressID": 10, "BillToAddressID": 10,
        "ShipMethod": "GROUND", "SubTotal": 1.5, "TaxAmt": 0.25, "Freight": 0.5, "TotalDue": 2.25,
        "OrderQty": qty, "ProductID": 7, "UnitPrice": 0.75, "UnitPriceDiscount": 0.0, "LineTotal": 1.5,
        "rowguid": "g", "ModifiedDate": ts,
    }
    if comment is not None:
        rec["Comment"] = comment
    return rec


def land(root, name, records):
    path = os.path.join(root, "landing", "orders", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("[\n" + ",\n".join(json.dumps(r) for r in records) + "\n]")


def dims(spark):
    # made-up dimension rows for the test
    return Dimensions(
        spark.createDataFrame([(1, "Ann", "Lee"), (1, "Ann", "Lee")], "CustomerID bigint, FirstName string, LastName string"),
        spark.createDataFrame([("10", "l1", None, "C", "S", "1")],
                              "AddressID string, AddressLine1 string, AddressLine2 string, City string, "
                              "StateProvince string, PostalCode string"),
        spark.createDataFrame([(7, "P-7")], "ProductID bigint, ProductNumber string"),
        date_dimension(spark, dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    )


def layout(spark, tmp_path):
    root = str(tmp_path / f"r{uuid.uuid4().hex[:6]}")
    os.makedirs(os.path.join(root, "landing", "orders"))
    return root, StreamLayout(new_run_database(spark, "stream_test"), os.path.join(root, "landing", "orders"),
                              os.path.join(root, "checkpoints"))


def test_two_waves_and_restarts_equal_the_batch_result(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    run_bronze(spark, lay)  # first start before anything landed: nothing to do
    land(root, "2023/03/05/a.json", [record(1), record(2, customer=9), record(1)])
    bronze, silver = run_order_streams(spark, lay, dims(spark))
    land(root, "2023/03/06/b.json", [record(3, day=6), record(4, day=6)])
    run_order_streams(spark, lay, dims(spark))
    run_order_streams(spark, lay, dims(spark))
    assert spark.table(bronze).count() == 5
    assert sorted(r.SalesOrderDetailID for r in spark.table(silver).collect()) == [1, 1, 1, 1, 3, 3, 4, 4]
    batch = star_fact(spark.table(bronze), dims(spark), lineage=True)
    assert sorted(r.SalesOrderDetailID for r in batch.collect()) == [1, 1, 1, 1, 3, 3, 4, 4]
    row = spark.table(silver).where("SalesOrderDetailID = 3").first()
    assert row.OrderDay == 6 and row.receipt_time is not None and row.source_file.endswith("2023/03/06/b.json")
    assert row.LineTotal == Decimal("1.50")
    per_file = {r.batch_file: (r.rows, r.missing_receipt) for r in rows_per_file(spark.table(bronze), root).collect()}
    assert per_file == {"landing/orders/2023/03/05/a.json": (3, 0), "landing/orders/2023/03/06/b.json": (2, 0)}


def test_all_waiting_rows_meet_the_dimensions_in_one_batch(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    land(root, "2023/03/05/a.json", [record(1)])
    line = spark.read.schema(declared_order_schema()).option("multiLine", "true").option("recursiveFileLookup", "true").json(lay.landing)
    lineage = "current_timestamp() AS receipt_time", "'a.json' AS source_file"
    files = spark.range(0, 1001, 1, 1001).selectExpr("id AS SalesOrderDetailID").join(line.drop("SalesOrderDetailID"))
    save_table(files.selectExpr("*", *lineage), lay.database, lay.bronze_table)
    assert len(spark.table(lay.bronze).inputFiles()) == 1001
    silver = run_silver(spark, lay, dims(spark))
    assert spark.table(silver).count() == 2 * 1001
    assert [n for n in os.listdir(lay.checkpoint("silver") + "/commits") if not n.startswith(".")] == ["0"]


def test_one_bad_value_keeps_the_rest_of_the_file(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    bad = record(2)
    bad["OrderQty"] = "many"  # a deliberately corrupted value, made up for the test
    land(root, "2023/03/05/a.json", [record(1), bad, record(3)])
    stream = read_landed_orders(spark, lay.landing, declared_order_schema(), view_name="bad_value_view")
    drain(append_to_table(stream, f"{lay.database}.raw", lay.checkpoint("raw")))
    got = sorted((r.SalesOrderDetailID, r.OrderQty) for r in spark.table(f"{lay.database}.raw").collect())
    assert got == [(1, 2), (2, None), (3, 2)]


def test_schema_is_tracked_until_refreshed(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    assert tracked_schema(spark, lay.landing, lay.schema_location) is None
    land(root, "2023/03/05/a.json", [record(1)])
    first = tracked_schema(spark, lay.landing, lay.schema_location)
    assert "Comment" not in first.names and dict((f.name, f.dataType.simpleString()) for f in first.fields)["LineTotal"] == "decimal(18,2)"
    land(root, "2024/03/05/b.json", [record(2, comment="late note")])
    assert tracked_schema(spark, lay.landing, lay.schema_location).names == first.names
    refreshed = tracked_schema(spark, lay.landing, lay.schema_location, refresh=True)
    assert refreshed.names == first.names + ["Comment"]
    assert tracked_schema(spark, lay.landing, lay.schema_location).names == refreshed.names
    assert infer_order_schema(spark, lay.landing).names[0] == "SalesOrderDetailID"


def test_manifest_lists_empty_files(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    land(root, "2023/03/05/a.json", [record(1), record(2)])
    with open(os.path.join(lay.landing, "empty.json"), "w") as out:
        out.write("[]")
    got = {r.batch_file: r.records for r in landing_manifest(spark, lay.landing, root).collect()}
    assert got == {"landing/orders/2023/03/05/a.json": 2, "landing/orders/empty.json": 0}


def test_silver_stream_salts_hot_keys_counted_on_bronze(spark, tmp_path):
    root, lay = layout(spark, tmp_path)
    land(root, "2023/03/05/a.json", [record(i) for i in range(1, 9)] + [record(20, customer=2)])
    run_bronze(spark, lay)
    stored = spark.table(lay.bronze)
    stream = star_fact(table_stream(spark, lay.bronze), dims(spark), lineage=True,
                       max_broadcast_rows=1, rows_per_task=2, key_sample=stored)
    drain(append_to_table(stream, f"{lay.database}.salted", lay.checkpoint("salted")))
    got = sorted(r.SalesOrderDetailID for r in spark.table(f"{lay.database}.salted").collect())
    want = sorted(r.SalesOrderDetailID for r in star_fact(stored, dims(spark), lineage=True).collect())
    assert got == want and len(got) == 16
