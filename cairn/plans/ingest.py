"""Appointment file ingestion: parse, quarantine, list, load once, report, and
the nightly run that ties ingestion to the appointment pipeline."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import new_workspace, tune
from cairn.functions.csv_lines import RAW_COLUMNS, convert_fields, good_rows, parse_lines
from cairn.plans.appointments import DASHBOARD_VIEW, AppointmentPipeline, pipeline_from, transform_sql
from cairn.plans.changes import APPOINTMENT_RAW_CURRENT_SQL
from cairn.sources.store import TableStore
from cairn.sources.tables import Tables, table_path
from cairn.streaming.ingest import FileIngest, LoadError, ingest_status, quarantine, stage_lines, stage_listing

log = logging.getLogger(__name__)

# Literal rows inserted by default: made-up appointments, as text in raw
# column order (patientid, appointmentid, gender, scheduledday, appointmentday,
# age, neighbourhood, scholarship, hipertension, diabetes, alcoholism, handcap,
# sms_received, no_show).
SAMPLE_APPOINTMENTS = (
    ("P-20417", "900000001", "F", "2025-03-04T09:15:00Z", "2025-03-11", "41.5", "VILA NOVA",
     "0", "1", None, "0", "0", "1", "No"),
)


class BadLiteralError(ValueError):
    """A literal value could not be converted to its raw column type."""


def typed_literals(spark: SparkSession, rows: Sequence[Sequence[str | None]]) -> DataFrame:
    """Convert literal text rows to typed raw rows, by the file-loading rules.

    Raises ``BadLiteralError`` (nothing converted) when any value is bad.
    """
    for r in rows:
        if len(r) != len(RAW_COLUMNS):
            raise BadLiteralError(f"expected {len(RAW_COLUMNS)} values, got {len(r)}")
    text = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    reason, typed = convert_fields({c: F.col(c) for c in RAW_COLUMNS})
    checked = text.select(reason.alias("_reason"), *[v.alias(c) for v, c in zip(typed, RAW_COLUMNS)])
    bad = checked.filter(F.col("_reason").isNotNull()).limit(1).collect()
    if bad:
        raise BadLiteralError(f"bad literal row ({bad[0]['_reason']})")
    return checked.drop("_reason")


# -- jobs over a data folder -----------------------------------------------------
def appointment_csv_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return good_rows(parse_lines(Tables(spark, folder).appointment_csv))


def appointment_csv_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    store = TableStore(spark, new_workspace(spark, "csv-quarantine"))
    return quarantine(store, Tables(spark, folder).appointment_csv)


def appointment_stage_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return stage_listing(Tables(spark, folder).appointment_csv)


def appointment_pipe_status_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return ingest_status(t.appointment_csv, t.loaded_files)


def _ingest(spark: SparkSession, folder: str, purpose: str) -> tuple[AppointmentPipeline, FileIngest]:
    p = AppointmentPipeline(spark, new_workspace(spark, purpose))
    p.raw.adopt(table_path(folder, "appointment_raw"), table_path(folder, "appointment_feed"))
    ingest = FileIngest(p.store, p.raw)
    ingest.adopt_history(table_path(folder, "loaded_files"))
    return p, ingest


def appointment_bulk_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all new staged files or none; on a bad line the raw table is returned unchanged."""
    tune(spark)
    p, ingest = _ingest(spark, folder, "bulk-load")
    try:
        ingest.bulk_load(Tables(spark, folder).appointment_csv)
    except LoadError as bad:
        log.warning("nothing loaded: %s", bad)
    return p.raw.stored()


def appointment_pipe_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    p, ingest = _ingest(spark, folder, "pipe-refresh")
    ingest.refresh(Tables(spark, folder).appointment_csv)
    return p.raw.stored()


def load_folder(spark: SparkSession, workspace: str, path: str) -> FileIngest:
    """Load the CSV files under ``path`` into the raw table of a workspace, which is created if there is none.

    Files with a bad line are left out, and files loaded before are not loaded again.
    """
    p = AppointmentPipeline(spark, workspace)
    ingest = FileIngest(p.store, p.raw)
    if not p.store.exists(ingest.history):
        p.raw.create()
        ingest.create_history()
    ingest.refresh(stage_lines(spark, path))
    return ingest


def appointment_append_rows_job(
    spark: SparkSession, folder: str, rows: Sequence[Sequence[str | None]] = SAMPLE_APPOINTMENTS
) -> DataFrame:
    """Insert literal rows into the raw table, recorded as one INSERT commit; returns the table with all commits."""
    tune(spark)
    p, _ = _ingest(spark, folder, "append-rows")
    p.raw.append_rows(typed_literals(spark, rows), "literal-rows")
    return p.raw.table()


def nightly_run(p: AppointmentPipeline, ingest: FileIngest, lines: DataFrame) -> DataFrame:
    """Load new staged files (the pipe), then consume every pending raw change
    into the final table, then read the dashboard view.  Loading comes first
    so the loaded rows reach the final table the same night; a rerun finds no
    new file and nothing pending, and adds nothing."""
    ingest.refresh(lines)
    p.consume()
    return p.spark.table(DASHBOARD_VIEW)


def appointment_nightly_run_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    p = pipeline_from(spark, folder, "nightly-run")
    ingest = FileIngest(p.store, p.raw)
    ingest.adopt_history(table_path(folder, "loaded_files"))
    p.define_dashboard()
    return nightly_run(p, ingest, Tables(spark, folder).appointment_csv)


# -- SQL stating the results (DuckDB dialect) ----------------------------------------
STAGE_LISTING_SQL = """
SELECT file_name, COUNT(*) AS line_count, SUM(octet_length(encode(line)) + 1) AS size_bytes
FROM appointment_csv GROUP BY file_name
"""
PIPE_STATUS_SQL = """
WITH s AS (
  SELECT file_name,
         SUM(CASE WHEN line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' THEN 1 ELSE 0 END) AS data_lines
  FROM appointment_csv GROUP BY file_name)
SELECT coalesce(s.file_name, h.file_name) AS file_name, s.file_name IS NOT NULL AS in_stage,
       h.file_name IS NOT NULL AS loaded, h.rows_loaded, s.data_lines
FROM s FULL OUTER JOIN loaded_files h ON s.file_name = h.file_name
"""
APPEND_ROWS_SQL = f"""
SELECT * FROM ({APPOINTMENT_RAW_CURRENT_SQL})
UNION ALL
SELECT 'P-20417', 900000001, 'F', TIMESTAMP '2025-03-04 09:15:00', TIMESTAMP '2025-03-11 00:00:00',
       42, 'VILA NOVA', 0, 1, NULL, 0, 0, 1, 'No'
"""

_RAW = ", ".join(RAW_COLUMNS)
_INTEGER = ["appointmentid", "age", "scholarship", "hipertension", "diabetes", "alcoholism",
            "handcap", "sms_received"]
_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?"


def _field(i: int) -> str:
    return f"v[{i + 1}]"


def _typed(i: int, name: str) -> str:
    f = _field(i)
    if name in _INTEGER:
        return f"TRY_CAST(TRY_CAST({f} AS DECIMAL(38,0)) AS BIGINT) AS {name}"
    if name in ("scheduledday", "appointmentday"):
        return f"TRY_CAST(replace(replace({f}, 'T', ' '), 'Z', '') AS TIMESTAMP) AS {name}"
    return f"{f} AS {name}"


_BAD_NUMBER = " OR ".join(
    f"({_field(i)} IS NOT NULL AND (NOT regexp_full_match({_field(i)}, '{_NUMERAL}') "
    f"OR TRY_CAST(TRY_CAST({_field(i)} AS DECIMAL(38,0)) AS BIGINT) IS NULL))"
    for i, n in enumerate(RAW_COLUMNS) if n in _INTEGER
)
_BAD_STAMP = " OR ".join(
    f"({_field(i)} IS NOT NULL AND (NOT regexp_full_match({_field(i)}, '{_STAMP}') "
    f"OR TRY_CAST(replace(replace({_field(i)}, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL))"
    for i, n in enumerate(RAW_COLUMNS) if n in ("scheduledday", "appointmentday")
)
PARSED_LINES_SQL = f"""
WITH b AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM appointment_csv WHERE line_no > 1),
t AS (
  SELECT *, regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS tok FROM b WHERE body <> ''),
f AS (
  SELECT *, array_to_string(tok, ',') = body AS ok,
         list_transform(tok, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                       WHEN x = '' THEN NULL ELSE x END) AS v
  FROM t)
SELECT file_name, line_no, line,
  CASE WHEN NOT ok OR len(v) <> 14 THEN 'field_count'
       WHEN length(v[1]) > 50 THEN 'too_long'
       WHEN {_BAD_NUMBER} THEN 'bad_number'
       WHEN {_BAD_STAMP} THEN 'bad_timestamp' END AS reason,
  {", ".join(_typed(i, n) for i, n in enumerate(RAW_COLUMNS))}
FROM f
"""
CSV_PARSE_SQL = f"SELECT file_name, line_no, {_RAW} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"
CSV_QUARANTINE_SQL = f"SELECT file_name, line_no, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"
_PENDING = f"SELECT * FROM ({PARSED_LINES_SQL}) p WHERE p.file_name NOT IN (SELECT file_name FROM loaded_files)"
PIPE_REFRESH_SQL = f"""
WITH p AS ({_PENDING})
SELECT {_RAW} FROM appointment_raw
UNION ALL
SELECT {_RAW} FROM p WHERE file_name NOT IN (SELECT file_name FROM p WHERE reason IS NOT NULL)
"""
BULK_LOAD_SQL = f"""
WITH p AS ({_PENDING})
SELECT {_RAW} FROM appointment_raw
UNION ALL
SELECT {_RAW} FROM p WHERE NOT EXISTS (SELECT 1 FROM p WHERE reason IS NOT NULL)
"""
NIGHTLY_RUN_SQL = f"""
WITH p AS ({_PENDING}),
loaded AS (SELECT {_RAW} FROM p WHERE file_name NOT IN (SELECT file_name FROM p WHERE reason IS NOT NULL)),
changes AS (
  SELECT {_RAW}, CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END AS d FROM appointment_feed
  UNION ALL SELECT {_RAW}, 1 FROM loaded),
n AS (SELECT {_RAW}, SUM(d) AS n FROM changes GROUP BY ALL HAVING SUM(d) > 0),
ins AS (SELECT {_RAW} FROM n, range(n::BIGINT))
{transform_sql("SELECT * FROM appointment_raw")}
UNION ALL
{transform_sql("SELECT * FROM ins")}
"""
