"""CSV text as column expressions.

Delivered files are handled as tables of lines or records, so a header can be
checked and fields bound by name before any value is typed.  These helpers split
a file into records and a record into fields, bind fields to header names, parse
typed values strictly, and format values back into CSV text, all with built-in
Spark functions.

Dialect: comma separated; a field holding a comma or a double quote is wrapped
in double quotes with inner quotes doubled; an empty field, quoted or not, is a
missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match.  A field starts at the line start or right after a comma
# (the comma itself is not consumed, so empty fields are never skipped) and is
# either a quoted run (doubled quotes allowed, closed right before a comma or the
# end of the record) or plain text up to the next comma.  Possessive quantifiers
# keep the regex engine from backtracking over long quoted text.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
# One record per match, with its line end.  A line feed, or CR LF, ends a record
# unless it stands inside a quoted field; a CR alone is text.
_RECORD_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"{_RECORD_FIELD}(?:,{_RECORD_FIELD})*+(?:\r?\n|\z)"

# The only timestamp text a file may carry.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Plain decimal numbers, optionally signed.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    quoted = field.rlike(r'(?s)^".*"$')
    text = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(text, F.lit(""))


def text_records(content: Column) -> Column:
    """The records of a file's whole text, without their line ends; empty lines are none."""
    found = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0)
    return F.filter(F.transform(found, lambda r: F.regexp_replace(r, r"\r?\n\z", "")), lambda r: r != "")


def raw_fields(line: Column) -> Column:
    """Fields of a CSV line as written, quotes still on."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line as values: quotes removed, empty fields null."""
    return F.transform(raw_fields(line), _unquote)


def header_names(header_line: Column) -> Column:
    """Column names of a header line, split at every comma."""
    return F.split(header_line, ",", -1)


def quoted_header_names(header_record: Column) -> Column:
    """Column names of a header record whose names may be quoted."""
    return F.transform(csv_fields(header_record), lambda name: F.coalesce(name, F.lit("")))


def bind(fields: Column, header: Column, name: str) -> Column:
    """The field a header names `name`, or null when the header lacks it."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def header_missing(header: Column, required: Sequence[str]) -> Column:
    """Required names absent from the header, in the given order."""
    req = F.array(*[F.lit(c) for c in required]) if required else F.array().cast("array<string>")
    return F.filter(req, lambda c: ~F.array_contains(header, c))


def header_unknown(header: Column, declared: Sequence[str]) -> Column:
    """Header names that are not declared or repeat an earlier name, in header order."""
    decl = F.array(*[F.lit(c) for c in declared])
    return F.filter(
        header,
        lambda x, i: (~F.array_contains(decl, x)) | (F.array_position(header, x) != i + 1),
    )


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; anything else is null."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text to decimal(p, s), rounding half away from zero; null when it
    is not a number or does not fit."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def csv_field(value: Column, quote_empty: bool = False) -> Column:
    """One value as CSV field text: null is empty, text holding a comma, quote,
    CR or LF is quoted with inner quotes doubled.  With quote_empty, empty text is
    quoted too, which tells it from null."""
    needs_quotes = value.rlike('[,"\r\n]' + (r"|^\z" if quote_empty else ""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def csv_text_of(col: Column, data_type: str) -> Column:
    """Text form of a typed column in the export dialect."""
    if data_type.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if data_type == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def csv_record(cols: Sequence[tuple[str, str]], quote_empty: bool = False) -> Column:
    """A whole CSV record (no line end) from (column, simple type name) pairs."""
    return F.concat_ws(",", *[csv_field(csv_text_of(F.col(c), t), quote_empty) for c, t in cols])
