"""Plan shapes that matter at scale: filters and column pruning reach the scan,
the ledger is never shuffled by the load, and no row-at-a-time Python runs."""

from __future__ import annotations

from ledger_ingest.operators import landing, loads
from ledger_ingest.plans import reports
from ledger_ingest.schema import TRANSACTIONS

from .conftest import data_dir


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_the_mark_and_required_checks_reach_the_batch_scan(spark, capsys):
    batch = spark.read.parquet(f"{data_dir('sf0.01')}/txn_feed.parquet")
    firsts = loads.first_per_key(loads.load_candidates(batch, "2024-12-19 00:00:00", TRANSACTIONS), "transaction_id")
    text = plan_text(firsts, capsys)
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThan(transaction_date," in pushed and "IsNotNull(transaction_id)" in pushed


def test_resent_conflicts_never_shuffles_the_ledger_at_full_width(spark, capsys):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.resent_conflicts(spark, data_dir("sf0.01"))
        text = plan_text(plan, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [block for block in text.split("\n\n") if "Exchange\n" in block and "_t_" in block]
    assert exchanges and all("description#" not in block.replace("_t_description#", "") for block in exchanges)


def test_quality_report_reads_five_columns_in_one_pass(spark, capsys):
    text = plan_text(reports.quality_report(spark, data_dir("sf0.01")), capsys)
    assert sum(1 for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line) == 1
    assert "ReadSchema: struct<transaction_id:string,account_id:string,transaction_date:timestamp_ntz," \
           "amount:decimal(12,2),transaction_type:string>" in text


def test_bad_lines_are_split_once_and_not_for_each_column(spark, capsys):
    lines = spark.createDataFrame([("a.csv", 1, "transaction_id"), ("a.csv", 2, "T1")], "file_name string, line_no long, line string")
    for found in (landing.quarantine_bad_lines(lines), landing.loadable_rows(lines)):
        capsys.readouterr()
        found.explain("extended")
        optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert optimized.count("regexp_extract_all") == 1
