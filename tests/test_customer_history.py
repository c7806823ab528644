"""Versions of customer details over a few made-up documents."""

from __future__ import annotations

import datetime as dt

from dimflow.plans.customer_history import DETAILS, customer_versions

SCHEMA = "CustomerID long, ModifiedDate timestamp_ntz, note string, " + ", ".join(f"{c} string" for c in DETAILS)


def day(n):
    return dt.datetime(2024, 1, n)


def document(customer, date, last_name, phone=None):
    details = dict.fromkeys(DETAILS) | {"LastName": last_name, "Phone": phone}
    return (customer, date, "made up", *details.values())


def versions(spark, rows):
    found = customer_versions(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.CustomerID, r.LastName, r.Phone, r.valid_from, r.valid_to, r.is_current) for r in found), key=str)


def test_versions_open_where_details_change(spark):
    rows = [
        document(1, None, "Abe"), document(1, day(2), "Abe"), document(1, day(3), "Abé"), document(1, day(4), "Abe"),
        document(1, day(4), "Abe"), document(1, day(4), None, "9"), document(2, day(5), None),
    ]
    expected = [
        (1, "Abe", None, None, day(3), False), (1, "Abé", None, day(3), day(4), False), (1, "Abe", None, day(4), None, True),
        (2, None, None, None, None, True),
    ]
    assert versions(spark, rows) == sorted(expected, key=str)
    assert versions(spark, rows[::-1] * 2) == sorted(expected, key=str)


def test_no_documents_give_no_versions(spark):
    assert versions(spark, []) == []
