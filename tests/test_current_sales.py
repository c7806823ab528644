"""Current order lines from a stream, as-of joins and the current sales fact.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from dimflow.operators.asof import as_of_join
from dimflow.plans.current_sales import CURRENT_SALES_SQL, load_current_sales
from dimflow.plans.customer_history import customer_versions
from dimflow.streaming.current import LINE_KEY, current_lines, snapshot_current_lines, update_current_lines
from dimflow.streaming.orders import declared_order_schema
from dimflow.warehouse.catalog import new_run_database
from tests.oracle import assert_same, duck


def version(line: int, revision: int | None, changed: int, **fields) -> dict:
    """One delivery of an order line."""
    record = {"SalesOrderID": line // 2, "SalesOrderDetailID": line, "RevisionNumber": revision, "ModifiedDate": f"2024-01-{changed:02d}T00:00:00"}
    return {k: v for k, v in {**record, **fields}.items() if v is not None}


DELIVERIES = [
    [version(1, 1, 1, Status=1, Comment="first"), version(2, 1, 1, OrderQty=1), version(3, None, 9)],
    [version(1, 3, 2, Status=5), version(2, 1, 1, OrderQty=1), version(3, 0, 1)],
    [version(1, 2, 9, Status=4, Comment="late"), version(2, 1, 1, OrderQty=2), version(2, 1, 1)],
]
CURRENT = {(1, 3, 5, None, None), (2, 1, None, 2, None), (3, 0, None, None, None)}


def seen(spark, name: str) -> list[tuple]:
    return [tuple(r) for r in spark.table(name).select("SalesOrderDetailID", "RevisionNumber", "Status", "OrderQty", "Comment").collect()]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_current_lines_in_any_order_with_restarts(spark, tmp_path, order):
    landing, database = tmp_path / "landing", new_run_database(spark, "current")
    landing.mkdir()

    def run() -> str:
        return update_current_lines(spark, str(landing), declared_order_schema(), database, str(tmp_path / "checkpoint"), max_files_per_trigger=1)

    name = run()
    assert seen(spark, name) == []
    for turn, k in enumerate(order):
        (landing / f"{turn}.json").write_text(json.dumps(DELIVERIES[k]))
        run()
        if turn == 1:
            assert snapshot_current_lines(spark, database) and snapshot_current_lines(spark, database) is None
    (landing / "again.json").write_text(json.dumps(DELIVERIES[order[0]]))
    run()
    run()
    found = seen(spark, name)
    assert set(found) == CURRENT and len(found) == 3


def test_lines_without_changes_since_the_snapshot_are_not_moved(spark, tmp_path):
    landing, database = tmp_path / "landing", new_run_database(spark, "unmoved")
    landing.mkdir()
    (landing / "a.json").write_text(json.dumps([version(line, 1, 1) for line in range(500)]))
    name = update_current_lines(spark, str(landing), declared_order_schema(), database, str(tmp_path / "checkpoint"))
    snapshot = snapshot_current_lines(spark, database)
    current = spark.table(name)
    assert len(current.collect()) == 500
    plan = current._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    (scan,) = [n for n, line in enumerate(plan) if "FileScan" in line and snapshot in line]
    above = [plan[n] for n in range(scan) if depth[n] < min(depth[n + 1 : scan + 1])]
    assert any("Union" in line for line in above) and not any("Exchange" in line or "Aggregate" in line for line in above)


def test_a_replayed_batch_replaces_itself(spark, tmp_path):
    """The progress of the second batch is lost, as in a stop before it was noted."""
    landing, database = tmp_path / "landing", new_run_database(spark, "replay")
    landing.mkdir()
    for turn in range(2):
        (landing / f"{turn}.json").write_text(json.dumps(DELIVERIES[turn]))
        name = update_current_lines(spark, str(landing), declared_order_schema(), database, str(tmp_path / "checkpoint"))
    before = sorted(seen(spark, name), key=str)
    stored = spark.table(f"{database}.current_order_lines_changes").count()
    for file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        file.unlink()
    update_current_lines(spark, str(landing), declared_order_schema(), database, str(tmp_path / "checkpoint"))
    assert sorted(seen(spark, name), key=str) == before
    assert spark.table(f"{database}.current_order_lines_changes").count() == stored


def test_as_of_join_equals_a_plain_search(spark):
    """One key holds most facts, and many of them share a time."""
    rng = random.Random(2)
    facts = [(i, rng.choice([1] * 6 + [2, 3, 4, None]), rng.choice([None, *range(12)])) for i in range(400)]
    versions = [(1, None, "a"), (1, 3, None), (1, 7, "c"), (2, 5, "d"), (3, None, "e"), (None, None, "x"), (5, 1, "f")]
    found = as_of_join(
        spark.createDataFrame(facts, "id int, k int, t int").repartition(7), spark.createDataFrame(versions, "k int, since int, v string"), "k", "t", "since", ["v"]
    )
    assert found.columns == ["id", "k", "t", "v"]

    def plain(k, t):
        held = [(since is not None, since or 0, v) for key, since, v in versions if key == k and t is not None and (since is None or since <= t)]
        return max(held, key=lambda h: h[:2])[2] if k is not None and held else None

    assert sorted(map(tuple, found.collect())) == sorted([(i, k, t, plain(k, t)) for i, k, t in facts], key=lambda r: r[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_sales_equal_their_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    fact = load_current_sales(spark, source)
    assert_same(fact, duck(source), CURRENT_SALES_SQL)
    lines = current_lines(spark.read.parquet(f"{source}/order_lines.parquet"))
    assert fact.agg(F.sum("LineTotal"), F.count("*")).first() == lines.agg(F.sum("LineTotal"), F.count("*")).first()
    assert fact.select(LINE_KEY).distinct().count() == fact.count()


def test_customer_as_known_at_order_time(spark):
    """A renamed customer keeps the earlier name in earlier orders, also at the very moment of the change."""
    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    documents = [(1, "Ann", day[1]), (1, "Anne", day[3])]
    columns = "CustomerID long, FirstName string, ModifiedDate timestamp"
    details = {c: F.lit(None).cast("string") for c in ("Title", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson", "EmailAddress", "Phone")}
    versions = customer_versions(spark.createDataFrame(documents, columns).withColumns(details))
    orders = spark.createDataFrame([(1, d) for d in day] + [(9, day[0])], "CustomerID long, OrderDate timestamp")
    found = as_of_join(orders, versions, "CustomerID", "OrderDate", "valid_from", ["FirstName"]).orderBy("CustomerID", "OrderDate").collect()
    assert [r["FirstName"] for r in found] == ["Ann", "Ann", "Ann", "Anne", "Anne", None]
