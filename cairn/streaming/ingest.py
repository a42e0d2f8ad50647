"""Loading staged CSV files into a tracked raw table, each file exactly once.

The stage is a DataFrame of physical lines (``file_name``, ``line_no``,
``line``); ``stage_lines`` builds one from a folder of files.  A load history
table records every loaded file with its row count and load time.

``refresh`` (the pipe) loads every staged file not in the history and free of
bad lines, skipping and reporting files with bad lines.  ``bulk_load`` is all
or nothing: any bad line fails the load before anything is written.

Restart safety: the state of the new files is stored as a table, and the label of
the load as an *intent*.  The raw rows (with their INSERT change rows) and the
history rows are appended under that label; the intent is cleared last.  A run
that finds an intent whose rows were recorded stores what is missing, without the
staged files; otherwise the files count as new.  So a stop at any point loads no
file twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.csv_lines import RAW_COLUMNS, is_data_line, parse_lines
from cairn.operators.joins import lookup_join
from cairn.schemas import FILE_STATUS, LOADED_FILES, QUARANTINE
from cairn.sources.store import TableStore
from cairn.streaming.change_stream import TrackedTable

log = logging.getLogger(__name__)

# Skipped files named in the log; the stored state of the files has them all.
MOST_LOGGED = 20


class LoadError(RuntimeError):
    """A staged file has a bad line; nothing was loaded."""

    def __init__(self, file_name: str, line_no: int, reason: str):
        super().__init__(f"bad line {line_no} in {file_name}: {reason}")
        self.file_name = file_name
        self.line_no = line_no
        self.reason = reason


def stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file under ``path`` as (file_name, line_no, line); only a line feed ends a line.

    Large files are read in blocks by several tasks.  The lines of each block are
    counted first, so every line knows its number in the file.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_row"))
    blocks = text.groupBy("file_name", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lookup_join(text, blocks, ["file_name", "_start"]).select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def list_stage_files(spark: SparkSession, path: str) -> DataFrame:
    """Files in a stage folder: name, size in bytes and modification time.

    File contents are not read: the binary-file source prunes ``content``.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def file_status(lines: DataFrame) -> DataFrame:
    """Per staged file: data lines and its first bad line (and reason)."""
    parsed = parse_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_reason"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
        "first_bad_line",
        "first_bad_reason",
    )


class FileIngest:
    """Loads staged files into ``raw`` and keeps the load history."""

    def __init__(self, store: TableStore, raw: TrackedTable, history: str = "loaded_files"):
        self.store = store
        self.raw = raw
        self.history = history
        self.status = f"{history}__latest_files"
        self.intent_path = f"{store.path(history)}/_INTENT"

    def adopt_history(self, path: str) -> None:
        self.store.adopt(self.history, [path], LOADED_FILES)

    def create_history(self) -> None:
        self.store.create(self.history, LOADED_FILES)

    def loaded(self) -> DataFrame:
        return self.store.read(self.history)

    def pending_lines(self, lines: DataFrame) -> DataFrame:
        """Lines of staged files that are not in the history."""
        done = self.loaded().select("file_name").distinct()
        return lookup_join(lines, done, "file_name", "left_anti")

    # -- loading ----------------------------------------------------------------
    def _check(self, lines: DataFrame) -> DataFrame:
        """The stored state of every staged file not loaded before."""
        self._finish_interrupted()
        self.store.replace(self.status, file_status(self.pending_lines(lines)), schema=FILE_STATUS)
        return self.store.read(self.status)

    def _load(self, lines: DataFrame) -> None:
        """Load the files that were found good."""
        label = f"load-{uuid.uuid4().hex}"
        self.store.fs.write_text(self.intent_path, label)
        rows = lookup_join(parse_lines(lines), self._good().select("file_name"), "file_name", "left_semi")
        self.raw.append_rows(rows.filter(F.col("reason").isNull()).select(*RAW_COLUMNS), label)
        self._record(label)

    def _good(self) -> DataFrame:
        return self.store.read(self.status).filter(F.col("first_bad_line").isNull())

    def _record(self, label: str) -> None:
        self.store.append(self.history, self._good().select("file_name", F.localtimestamp(), "data_rows"), label)
        self.store.fs.write_text(self.intent_path, "")

    def _finish_interrupted(self) -> None:
        label = self.store.fs.read_text(self.intent_path)
        # If the load hadn't recorded its rows, its files are still new.
        if label and self.raw.finish_append(label):
            self._record(label)

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Load every new staged file that has no bad line, and skip the others.

        Returns the new files: file_name, data_rows, and first_bad_line and
        first_bad_reason of those skipped.
        """
        status = self._check(lines)
        skipped = status.filter(F.col("first_bad_line").isNotNull())
        for r in skipped.orderBy("file_name").limit(MOST_LOGGED).collect():
            log.warning("skipped %s: line %s is bad (%s)", r["file_name"], r["first_bad_line"], r["first_bad_reason"])
        self._load(lines)
        return status

    def bulk_load(self, lines: DataFrame) -> DataFrame:
        """Load every new staged file, or nothing if any of them has a bad line; returns them as ``refresh`` does."""
        status = self._check(lines)
        for r in status.filter(F.col("first_bad_line").isNotNull()).orderBy("file_name").limit(1).collect():
            raise LoadError(r["file_name"], r["first_bad_line"], r["first_bad_reason"])
        self._load(lines)
        return status


def quarantine(store: TableStore, lines: DataFrame, name: str = "appointment_quarantine") -> DataFrame:
    """Store every bad data line with its reason; returns the stored table."""
    parsed = parse_lines(lines)
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    store.replace(name, bad, schema=QUARANTINE)
    return store.read(name)


def stage_listing(lines: DataFrame) -> DataFrame:
    """Per staged file: lines (header and empty ones included) and bytes."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
    )


def ingest_status(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per file in the stage or the history: staged, loaded, rows loaded and
    data lines waiting."""
    staged = lines.groupBy("file_name").agg(
        F.sum(F.when(is_data_line(F.col("line_no"), F.col("line")), 1).otherwise(0)).cast("long").alias("data_lines")
    )
    done = history.select("file_name", "rows_loaded")
    j = staged.alias("s").join(done.alias("h"), F.col("s.file_name") == F.col("h.file_name"), "full_outer")
    return j.select(
        F.coalesce(F.col("s.file_name"), F.col("h.file_name")).alias("file_name"),
        F.col("s.file_name").isNotNull().alias("in_stage"),
        F.col("h.file_name").isNotNull().alias("loaded"),
        F.col("h.rows_loaded").cast("long").alias("rows_loaded"),
        F.col("s.data_lines").alias("data_lines"),
    )
