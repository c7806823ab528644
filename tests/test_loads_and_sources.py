from __future__ import annotations

import uuid

import pytest
from dimflow.warehouse.catalog import (
    create_table_as_select_if_absent,
    new_run_database,
    qualified,
    table_comment,
)

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_ctas_if_absent_is_a_no_op_the_second_time(spark):
    database = new_run_database(spark, "ctas_test")
    assert create_table_as_select_if_absent(spark, database, "t", spark.range(2), comment="first")
    assert not create_table_as_select_if_absent(spark, database, "t", spark.range(5), comment="second")
    assert spark.table(qualified(database, "t")).count() == 2
    assert table_comment(spark, database, "t") == "first"
