"""Values that don't fit their type are kept.  All records are made up for the tests."""

from __future__ import annotations

import json

from dimflow.functions.schema import parse_hints
from dimflow.streaming.rescue import rescue_bronze, rescued_values, with_rescued_values
from dimflow.warehouse.catalog import new_run_database

HINTS = "id BIGINT, small TINYINT, amount DECIMAL(6,2), price FLOAT, day TIMESTAMP, flag BOOLEAN, word STRING"


def test_misfits_are_kept_with_their_file_and_field(spark, tmp_path):
    landing = tmp_path / "in" / "orders"
    landing.mkdir(parents=True)
    table = f"{new_run_database(spark, 'rescue')}.bronze"
    good = {"id": 1, "small": -128, "amount": 12.5, "price": 0.1, "day": "2024-02-29T01:02:03", "flag": False, "word": "a\"b"}
    bad = {"id": 2, "small": 128, "amount": 1.005, "price": "cheap", "day": "soon", "flag": "maybe", "word": 7}
    odd = {"id": 3, "small": 2.5, "amount": None, "word": "", "other": 1}
    nested = {"id": 4, "small": {"a": 1}, "amount": 123456}
    (landing / "a b+c.json").write_text(json.dumps([good, bad]))
    (landing / "broken.json").write_text('[{"id": 9, ')
    run = lambda: rescue_bronze(spark, str(landing), parse_hints(HINTS), table, str(tmp_path / "checkpoint"))
    run()
    (landing / "later.json").write_text(json.dumps([odd, nested, bad]))
    run()
    run()
    bronze = spark.table(table)
    rows = {r["id"]: r for r in bronze.collect()}
    assert bronze.count() == 5 and set(rows) == {1, 2, 3, 4}
    first = rows[1]
    assert (first["small"], str(first["amount"]), round(first["price"], 6), first["flag"], first["word"]) == (-128, "12.50", 0.1, False, 'a"b')
    assert first["day"].isoformat() == "2024-02-29T01:02:03" and first["rescued"] == []
    assert rows[2]["word"] == "7" and rows[3]["word"] == "" and rows[3]["amount"] is None
    found = sorted(tuple(r) for r in rescued_values(bronze, str(tmp_path / "in"), "id").collect())
    values = [("amount", "1.005"), ("day", "soon"), ("flag", "maybe"), ("price", "cheap"), ("small", "128")]
    both = [(2, f"orders/{file}.json", *v) for file in ("a b+c", "later") for v in values]
    assert found == sorted([*both, (3, "orders/later.json", "small", "2.5"), (4, "orders/later.json", "amount", "123456"),
                            (4, "orders/later.json", "small", '{"a":1}')])


def test_each_value_is_brought_to_its_type_once(spark):
    schema = parse_hints("day TIMESTAMP, word STRING")
    records = spark.createDataFrame([('"soon"', '"a"')], "day string, word string").selectExpr("parse_json(day) AS day", "parse_json(word) AS word")
    plan = with_rescued_values(records, schema)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("TimestampType") == 1
