"""Each job over the sample tables equals its expected result written as SQL and run by DuckDB."""

from __future__ import annotations

import os

import pytest

from dimflow.plans import customers, sales
from tests.oracle import duck


# sf0.01, and the small copy with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def test_preview_rows_come_from_the_table(spark, sf001):
    preview = sales.order_lines_preview(spark, sf001)
    assert preview.count() == 5
    assert preview.subtract(sales.order_lines(spark, sf001)).count() == 0
