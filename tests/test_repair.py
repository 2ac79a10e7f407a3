"""Repair of mistyped stock codes, against all-pairs edit distance and by hand."""

import os

import pytest

from oracle import compare
from tillroll.operators.repair import STOCK_CODE_REPAIR_SQL, stock_code_repair
from tillroll.plans import reports


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, sf):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    compare(reports.stock_code_repair(spark, tables), STOCK_CODE_REPAIR_SQL, tables)


def test_odd_codes(spark):
    catalog = spark.createDataFrame([("85123A", " Café mug "), ("85123B", None), ("POST", "x"), ("M", "manual")], "stock_code string, description string")
    # made-up typing errors: swapped, missing, added and foreign characters, and codes that are no codes
    lines = [(" 85123a", "CAFÉ MUG"), (" 85123a", None), ("8512A", "mug"), ("85132A", "y"), ("85123", "café mug"), ("", "manual"), ("z" * 3000, None), ("POST", "x"), ("PÖST", "X ")]
    got = {tuple(r) for r in stock_code_repair(spark.createDataFrame(lines, "stock_code string, description string"), catalog).collect()}
    assert got == {
        (" 85123a", "85123A", 0, 2, 1), ("8512A", "85123A", 1, 1, 0), ("85132A", "85123A", 2, 1, 0), ("85123", "85123A", 1, 1, 1), ("85123", "85123B", 1, 1, 0),
        ("", "M", 1, 1, 1), ("z" * 3000, None, None, 1, 0), ("PÖST", "POST", 1, 1, 1),
    }
