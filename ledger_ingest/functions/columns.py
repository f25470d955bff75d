"""Column expressions shared by the operators.

All of these build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import EPOCH


def as_text(value: object) -> str:
    """Render a time value as 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def ts_literal(value: object) -> Column:
    """A zone-free timestamp literal; a column is taken as it is.

    Going through text keeps the value exactly as written whatever the session
    time zone is; a Python datetime literal would be read as local time.
    """
    return value if isinstance(value, Column) else F.lit(as_text(value)).cast("timestamp_ntz")


def date_literal(value: object) -> Column:
    return F.lit(as_text(value)[:10]).cast("date")


def epoch() -> Column:
    return ts_literal(EPOCH)


def names_where(conditions: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    if not conditions:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions]),
        lambda x: x.isNotNull(),
    )


def missing_columns(columns: Iterable[str]) -> Column:
    """Array of the listed columns that are null in this row, in order."""
    return names_where([(c, F.col(c).isNull()) for c in columns])


def any_null(columns: Iterable[str]) -> Column:
    cols = list(columns)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_present(columns: Iterable[str]) -> Column:
    return ~any_null(columns)


def count_where(cond: Column) -> Column:
    """Rows for which cond is true; null counts as false, empty input gives 0."""
    return F.count(F.when(cond, F.lit(1)))
