"""Every report with reference SQL returns what the SQL returns, on clean and odd data."""

from __future__ import annotations

import pytest

from ledger_ingest.plans import reports
from ledger_ingest.plans.reference_sql import all_reference_sql

from .conftest import data_dir
from .oracle import assert_same

REPORTS = sorted(n for n in all_reference_sql() if hasattr(reports, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(reports, name)(spark, path)
    assert_same(df, path, all_reference_sql()[name])


@pytest.mark.parametrize(
    "name", ["future_dated_count", "load_volume_by_day", "late_rows_skipped", "high_water_mark", "latest_run_per_day"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    path = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        assert_same(getattr(reports, name)(spark, path), path, all_reference_sql()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
