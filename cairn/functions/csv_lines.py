"""Parsing staged CSV lines into typed appointment rows, in Spark expressions.

The stage is a table of physical lines (``file_name``, ``line_no``, ``line``).
Line 1 of each file is a header and is skipped; fields bind by position.

Rules, matching the warehouse's comma-delimited file format with one header
line:

* one trailing carriage return is dropped; lines then empty are ignored;
* fields are split on commas outside double quotes; inside quotes a doubled
  quote is a quote; an empty unquoted field is NULL; nothing is trimmed; a
  field that is quoted only in part keeps its quotes;
* integers are decimal numerals, fractions rounding half away from zero;
* timestamps are ``yyyy-mm-dd hh:mm:ss``, ``yyyy-mm-ddThh:mm:ssZ`` (taken as
  written) or ``yyyy-mm-dd`` (midnight).

A bad line gets the first reason that applies: ``field_count``, ``too_long``
(patient id over 50 characters), ``bad_number``, ``bad_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.partitioning import spread
from cairn.schemas import APPOINTMENT_RAW, PATIENT_ID_MAX_LENGTH

RAW_COLUMNS = [f.name for f in APPOINTMENT_RAW.fields]
INTEGER_COLUMNS = [f.name for f in APPOINTMENT_RAW.fields if f.dataType.typeName() == "long"]
TIMESTAMP_COLUMNS = [
    f.name for f in APPOINTMENT_RAW.fields if f.dataType.typeName() == "timestamp_ntz"
]

# One field followed by its comma; the line gets a trailing comma appended so
# every field has one.  Commas within "..." don't end it, wherever the quotes
# stand.  Possessive quantifiers keep Java's regex engine from backtracking on
# long fields.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf'((?:{QUOTED}|[^,"]++)*+),'
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?\z"
)

REASONS = ["field_count", "too_long", "bad_number", "bad_timestamp"]


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_data_line(line_no: Column, line: Column) -> Column:
    """Lines after the header that are not empty once the CR is dropped."""
    return (line_no > 1) & (strip_line_end(line) != "")


def _unquote(token: Column) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token.rlike(rf"^{QUOTED}\z"), F.regexp_replace(inner, '""', '"'))
        .when(token == "", F.lit(None).cast("string"))
        .otherwise(token)
    )


def _integer(text: Column) -> Column:
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def _timestamp(text: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return plain.try_cast("timestamp_ntz")


def convert_fields(text: dict[str, Column]) -> tuple[Column, list[Column]]:
    """Convert 14 text fields (NULL for an empty field) to the raw column
    types.  Returns the first value-level reason that applies (``too_long``,
    ``bad_number``, ``bad_timestamp``; NULL when none) and the typed values in
    raw column order."""
    too_long = F.coalesce(F.length(text["patientid"]) > PATIENT_ID_MAX_LENGTH, F.lit(False))
    bad_number = F.lit(False)
    for name in INTEGER_COLUMNS:
        t = text[name]
        bad_number = bad_number | (t.isNotNull() & (~t.rlike(NUMERAL_PATTERN) | _integer(t).isNull()))
    bad_time = F.lit(False)
    for name in TIMESTAMP_COLUMNS:
        t = text[name]
        bad_time = bad_time | (t.isNotNull() & (~t.rlike(TIMESTAMP_PATTERN) | _timestamp(t).isNull()))
    reason = (
        F.when(too_long, "too_long").when(bad_number, "bad_number").when(bad_time, "bad_timestamp")
    )
    typed = []
    for field in APPOINTMENT_RAW.fields:
        t = text[field.name]
        if field.name in INTEGER_COLUMNS:
            v = _integer(t)
        elif field.name in TIMESTAMP_COLUMNS:
            v = _timestamp(t)
        else:
            v = t
        typed.append(v.cast(field.dataType))
    return reason, typed


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the stage with ``reason`` (NULL for a good line) and the
    14 typed raw columns (meaningful for good lines only).

    Output columns: file_name, line_no, line, reason, then the raw columns.
    """
    body = strip_line_end(F.col("line"))
    tokens = F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    # Each step's output passes through a one-row generator (inline): filters
    # on the reason are then pushed no further down, so the tokenizer runs
    # once per line instead of once per reference to a field.
    data = spread(lines).filter(is_data_line(F.col("line_no"), F.col("line"))).select(
        "file_name", "line_no", "line",
        F.inline(F.array(F.struct(body.alias("_body"), tokens.alias("_tok")))),
    )
    data = data.select(
        "file_name", "line_no", "line",
        F.inline(F.array(F.struct(
            F.transform(F.col("_tok"), _unquote).alias("_f"),
            (F.array_join(F.col("_tok"), ",") == F.col("_body")).alias("_ok"),
        ))),
    )

    text = {name: F.try_element_at(F.col("_f"), F.lit(i + 1)) for i, name in enumerate(RAW_COLUMNS)}
    bad_count = ~F.col("_ok") | (F.size(F.col("_f")) != len(RAW_COLUMNS))
    value_reason, typed = convert_fields(text)
    reason = F.when(bad_count, "field_count").otherwise(value_reason)
    typed = [F.when(~bad_count, v).alias(name) for v, name in zip(typed, RAW_COLUMNS)]
    return data.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def good_rows(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and the 14 typed columns of the good lines."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *RAW_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, the line as staged and its reason, for bad lines."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
