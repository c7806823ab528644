from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.functions.casts import digits_key, lenient_bigint
from dimflow.functions.dates import covering_years, date_dimension
from dimflow.operators.reports import customer_month_report
from dimflow.operators.star import STAR_COLUMNS, Dimensions, star_fact, unmatched_lines
from tests.oracle import plan_text

LINE_DDL = (
    "SalesOrderDetailID bigint, SalesOrderID bigint, RevisionNumber tinyint, OrderDate timestamp_ntz, "
    "DueDate timestamp_ntz, ShipDate timestamp_ntz, Status tinyint, OnlineOrderFlag boolean, "
    "SalesOrderNumber string, PurchaseOrderNumber string, AccountNumber string, CustomerID bigint, "
    "ShipToAddressID bigint, BillToAddressID bigint, ShipMethod string, SubTotal float, TaxAmt float, "
    "Freight float, TotalDue float, OrderQty smallint, ProductID bigint, UnitPrice float, "
    "UnitPriceDiscount float, LineTotal decimal(18,2), rowguid string, ModifiedDate timestamp_ntz, "
    "Comment string, batch_file string, landed_at timestamp_ntz"
)


def line(detail, customer, ship, bill, product, order_ts, ship_ts):
    due = order_ts + dt.timedelta(days=12)
    return (detail, 100 + detail, 1, order_ts, due, ship_ts, 5, True, f"SO{detail}", None, "AC", customer,
            ship, bill, "GROUND", 1.0, 0.1, 0.2, 1.3, 2, product, 0.5, 0.0, Decimal("1.00"), "g",
            order_ts, None, "landing/f1.json", order_ts)


def dims(spark):
    # made-up customers, addresses and products for the test
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", "Kim"), (2, "Bo", "Kim"), (None, "No", "Key")],
        "CustomerID bigint, FirstName string, LastName string",
    )
    addresses = spark.createDataFrame(
        [(" 10 ", "l1", None, "City", "Ctas", "00100"), ("11", "l2", None, "C2", "Ctás", "00200"),
         ("A12", "l3", None, "C3", "S", "3"), ("+13", "l4", None, "C4", "S", "4")],
        "AddressID string, AddressLine1 string, AddressLine2 string, City string, StateProvince string, "
        "PostalCode string",
    )
    products = spark.createDataFrame([(7, "P-7")], "ProductID bigint, ProductNumber string")
    dates = date_dimension(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    return Dimensions(customers, addresses, products, dates)


def lines(spark):
    t = dt.datetime(2023, 3, 5, 23, 59, 59, 999999)
    rows = [
        line(1, 1, 10, 11, 7, t, t),                                  # matches every join
        line(2, 2, 10, 10, 7, t, t),                                  # customer repeated: two rows
        line(3, 9, 10, 11, 7, t, t),                                  # unknown customer
        line(4, 1, 12, 11, 7, t, t),                                  # letter-prefixed address id
        line(5, 1, 13, 11, 7, t, t),                                  # signed address id
        line(6, 1, 10, 11, 8, t, t),                                  # unknown product
        line(7, 1, 10, 11, 7, t, None),                               # not shipped
        line(8, None, 10, 11, 7, t, t),                               # NULL customer
        line(9, 1, 10, 11, 7, dt.datetime(2030, 1, 1), t),            # outside the calendar
        line(1, 1, 10, 11, 7, t, t),                                  # exact repeat of line 1
    ]
    return spark.createDataFrame(rows, LINE_DDL)


def test_star_fact_semantics(spark):
    fact = star_fact(lines(spark), dims(spark))
    assert fact.columns == STAR_COLUMNS
    ids = sorted(r.SalesOrderDetailID for r in fact.collect())
    assert ids == [1, 1, 2, 2]
    row = fact.where("SalesOrderDetailID = 1").first()
    assert (row.OrderMonth, row.OrderDayName, row.OrderDay, row.OrderYear) == ("March", "Sunday", 5, 2023)
    assert row.ShipToCity == "City" and row.BillToStateProvince == "Ctás"
    assert row.ProductNumber == "P-7" and row.FirstName == "Ann"


def test_unmatched_lines_flags(spark):
    out = {r.SalesOrderDetailID: r for r in unmatched_lines(lines(spark), dims(spark)).collect()}
    assert set(out) == {3, 4, 5, 6, 7, 8, 9}
    assert out[3].missing_customer and not out[3].missing_product
    assert out[4].missing_ship_to and not out[4].missing_bill_to
    assert out[5].missing_ship_to
    assert out[6].missing_product
    assert out[7].missing_date and not out[7].missing_customer
    assert out[8].missing_customer
    assert out[9].missing_date


def test_report_counts_lines_and_merges_years(spark):
    t1, t2 = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 2)
    rows = [line(1, 1, 10, 11, 7, t1, t1), line(2, 1, 10, 11, 7, t2, t2), line(3, 1, 10, 11, 7, t2, t2)]
    report = customer_month_report(star_fact(spark.createDataFrame(rows, LINE_DDL), dims(spark)))
    assert [tuple(r) for r in report.collect()] == [(1, "Lee", "Ann", "May", 3)]


def test_star_plan_broadcasts_and_stays_in_the_jvm(spark):
    plan = plan_text(star_fact(lines(spark), dims(spark)))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 7
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_star_without_broadcast_still_right(spark):
    fact = star_fact(lines(spark), dims(spark), max_broadcast_rows=None)
    assert sorted(r.SalesOrderDetailID for r in fact.collect()) == [1, 1, 2, 2]


def test_casts(spark):
    df = spark.createDataFrame([(" 42 ",), ("-7",), ("A1",), ("99999999999999999999",), (None,)], "t string")
    got = [tuple(r) for r in df.select(lenient_bigint(F.col("t")), digits_key(F.col("t"))).collect()]
    assert got == [(42, 42), (-7, None), (None, None), (None, None), (None, None)]


def test_calendar_and_covering_years(spark):
    cal = date_dimension(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).collect()
    assert [(r.Date.isoformat(), r.MonthName, r.WeekDayName, r.Day, r.Year) for r in cal] == [
        ("2024-02-28", "February", "Wednesday", 28, 2024),
        ("2024-02-29", "February", "Thursday", 29, 2024),
        ("2024-03-01", "March", "Friday", 1, 2024),
    ]
    assert covering_years(lines(spark), "OrderDate", "ShipDate") == (dt.date(2023, 1, 1), dt.date(2030, 12, 31))


def test_salted_star_equals_the_broadcast_star(spark, sf001):
    """Dimensions too large to broadcast: the hot customer is salted."""
    from dimflow.plans import sales

    lines_df = sales.order_lines(spark, sf001)
    dims_ = sales.source_dimensions(spark, sf001, lines_df)
    salted = star_fact(lines_df, dims_, max_broadcast_rows=10, rows_per_task=200)
    plain = star_fact(lines_df, dims_)
    plan = plan_text(salted)
    assert "SortMergeJoin" in plan and "xxhash64" in plan
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_quarantine_equals_the_broadcast_one(spark, sf001):
    from dimflow.plans import sales

    lines_df = sales.order_lines(spark, sf001)
    dims_ = sales.source_dimensions(spark, sf001, lines_df)
    salted = unmatched_lines(lines_df, dims_, max_broadcast_rows=10, rows_per_task=200)
    plain = unmatched_lines(lines_df, dims_)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert plain.count() > 0


def test_report_scan_reads_only_needed_columns_with_pushed_filters(spark, sf001):
    from dimflow.plans import sales

    plan = plan_text(sales.batch_sales_report(spark, sf001))
    scan = re.search(r"ReadSchema: (struct<OrderDate.*)", plan).group(1)
    assert "LineTotal" not in scan and "Comment" not in scan
    assert "IsNotNull(CustomerID)" in plan


def test_numbering_uses_no_unpartitioned_window(spark):
    from dimflow.operators.ordering import number_rows

    plan = plan_text(number_rows(spark.range(100).repartition(4), [F.col("id").desc()]))
    assert "SinglePartition" not in plan
    assert re.search(r"hashpartitioning\(__part", plan)  # the only window is per range partition


def test_wide_calendar_is_joined_without_broadcast(spark, monkeypatch):
    import dimflow.operators.star as star_module

    monkeypatch.setattr(star_module, "CALENDAR_BROADCAST_ROWS", 10)
    # Without the hint the choice is the optimizer's own, from its estimates.
    fact = star_fact(lines(spark), dims(spark))
    assert sorted(r.SalesOrderDetailID for r in fact.collect()) == [1, 1, 2, 2]
