"""Landed-file parsing against a plain-Python reading of the same lines
(the csv module, one file at a time)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from ledger_ingest.operators import landing
from ledger_ingest.schema import TRANSACTIONS

from .conftest import data_dir

DECLARED = TRANSACTIONS.file_names
REQUIRED = list(TRANSACTIONS.required)


def _ts(text):
    if text is None:
        return None, False
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None, True
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
    except ValueError:
        return None, True


def _dec(text):
    if text is None:
        return None, False
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text):
        return None, True
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    return (v, False) if abs(v) < Decimal(10) ** 10 else (None, True)


def brute_force(folder):
    df = pd.read_parquet(os.path.join(folder, "txn_landing.parquet")).sort_values(["file_name", "line_no"])
    out = []
    for name, g in df.groupby("file_name"):
        header_line = g[g["line_no"] == 1]["line"].iloc[0]
        header = header_line.split(",")
        valid = all(c in header for c in DECLARED if c != "status") and all(
            h in DECLARED and header.index(h) == i for i, h in enumerate(header)
        )
        for _, r in g[g["line_no"] > 1].iterrows():
            fields = next(csv.reader([r["line"]])) if r["line"] != "" else [""]
            fields = [f if f != "" else None for f in fields]
            rec = {"file_name": name, "line_no": int(r["line_no"]), "line": r["line"], "valid": valid}
            rec["count_ok"] = len(fields) == len(header)
            values = dict(zip(header, fields)) if rec["count_ok"] else {}
            typed, bad = {}, []
            for c in DECLARED:
                text = values.get(c)
                if c == "transaction_date":
                    typed[c], b = _ts(text)
                elif c in ("amount", "balance_after"):
                    typed[c], b = _dec(text)
                else:
                    typed[c], b = text, False
                if b:
                    bad.append(c)
            if rec["count_ok"] and "status" not in header:
                typed["status"] = "SETTLED"
            rec.update(typed)
            rec["bad"] = bad
            rec["bad_header_order"] = sorted(bad, key=header.index)
            out.append(rec)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_quarantine_and_status_default_match_a_python_reading(spark, folder):
    path = data_dir(folder)
    want = brute_force(path)
    lines = spark.read.parquet(os.path.join(path, "txn_landing.parquet"))

    parsed = {(r.file_name, r.line_no): r for r in landing.parse_transaction_files(lines).collect()}
    expect_parsed = {(w["file_name"], w["line_no"]): w for w in want if w["valid"]}
    assert set(parsed) == set(expect_parsed)
    for k, w in expect_parsed.items():
        got = parsed[k]
        error = None if w["count_ok"] else "field_count"
        if w["count_ok"] and w["bad_header_order"]:
            error = "unparseable:" + w["bad_header_order"][0]
        assert got.error == error, k
        for c in DECLARED:
            assert getattr(got, c) == (w.get(c) if w["count_ok"] else None), (k, c)

    bad = {(r.file_name, r.line_no): r.reason for r in landing.quarantine_bad_lines(lines).collect()}
    expect_bad = {}
    for w in want:
        if not w["valid"]:
            reason = "header"
        elif not w["count_ok"]:
            reason = "field_count"
        elif w["bad"]:
            reason = "unparseable:" + w["bad"][0]
        else:
            missing = [c for c in REQUIRED if w.get(c) is None]
            reason = "missing:" + missing[0] if missing else None
        if reason:
            expect_bad[(w["file_name"], w["line_no"])] = reason
    assert bad == expect_bad

    status = {(r.file_name, r.line_no): r.status for r in landing.apply_status_default(lines).collect()}
    assert status == {(w["file_name"], w["line_no"]): w.get("status") for w in want if w["count_ok"]}
