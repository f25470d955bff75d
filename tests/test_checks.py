"""Quality checks given as data."""

from __future__ import annotations

import pytest

from ledger_ingest.operators.checks import REPEATED, Check, run_checks, transaction_checks
from ledger_ingest.operators.quality import quality_report

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_standard_profile_is_nine_definitions(spark, folder):
    batch, clock = spark.read.parquet(f"{data_dir(folder)}/txn_feed.parquet"), "2025-01-01 00:00:00"
    found = run_checks({"txn_feed": batch}, transaction_checks(clock)).select("ordinal", "column_name", "n", "message")
    want = quality_report(batch, clock).select("ordinal", "column_name", "n", "message")
    assert sorted(found.collect()) == sorted(want.collect()) != []


def test_definitions_may_come_from_a_table(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), (None, 3), (None, 3)], "id string, x int")
    table = spark.createDataFrame(
        [(1, "t", "id", REPEATED, "{column} repeats {n} times, 100 %"), (2, "t", "x", "x > 5", "{n}"), (3, "t", "x", "x > 2", "{n} large")],
        "ordinal int, table_name string, column_name string, rule string, message string",
    )
    found = run_checks({"t": rows, "unused": rows}, table.collect()).collect()
    assert [tuple(row) for row in found] == [(1, "t", "id", 2, "id repeats 2 times, 100 %"), (3, "t", "x", 2, "2 large")]
    assert run_checks({"t": rows.limit(0)}, table.collect()).collect() == []


@pytest.mark.parametrize(("table", "column", "name"), [("other", "id", "other"), ("t", "y", "y")])
def test_unknown_names_are_refused(spark, table, column, name):
    with pytest.raises(ValueError, match=f": {name}$"):
        run_checks({"t": spark.createDataFrame([("a",)], "id string")}, [Check(1, table, column, "true", "{n}")])
