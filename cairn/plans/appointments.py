"""Appointment no-show pipeline: raw table -> 17-column final table -> dashboard.

* The *transform* maps each raw row to one final row (see
  ``cairn.functions.appointments``): one projection, no shuffle.
* A *full refresh* rebuilds the final table from the raw table and returns the
  status ``Data Loaded Successfully``.
* The *incremental* run consumes the raw table's change stream and appends the
  transform of every net INSERT row; DELETE rows are ignored, so an updated
  appointment keeps its old final row and gains a new one.
* A *sync* carries corrected and deleted appointments into the stored final table
  as well, rewriting only the files that hold outdated rows.
* A *reset* drops the stream and empties both tables for a new start.
* The *dashboard* is a named view of the final table's 17 columns that follows
  later writes, and the reports below aggregate it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import new_workspace, tune
from cairn.functions.appointments import transform_appointments
from cairn.operators.approx import distinct_estimate
from cairn.operators.joins import lookup_join
from cairn.operators.multiset import apply_changes, expand_counts, net_scores
from cairn.schemas import APPOINTMENT_FINAL, APPOINTMENT_RAW, DISCARDED, PATIENT_ID_MAX_LENGTH
from cairn.sources.store import TableStore
from cairn.sources.tables import Tables, table_path
from cairn.streaming.change_stream import ChangeStream, TrackedTable, net_inserts

RAW = "appointment_raw"
FINAL = "appointment_final"
STREAM = "hospital_stream"
DASHBOARD_VIEW = "vw_appointment_dashboard"
LOADED = "Data Loaded Successfully"
RAW_COLUMNS = APPOINTMENT_RAW.names
FINAL_COLUMNS = APPOINTMENT_FINAL.names


def final_rows(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The final table as the incremental run leaves it: the transform of every
    raw row, then of every net INSERT row of the feed."""
    return transform_appointments(raw).unionByName(transform_appointments(net_inserts(feed, RAW_COLUMNS)))


def run_transform(store: TableStore, source: str, transform, target: str) -> str:
    """Read ``source``, transform it, replace ``target`` (keeping its declared
    schema) and return a status string: a stored procedure as a Spark job."""
    schema = store.schema(target) if store.exists(target) else APPOINTMENT_FINAL
    store.replace(target, transform(store.read(source)), schema=schema)
    return LOADED


class AppointmentPipeline:
    """Raw table (tracked), its stream, the final table and the dashboard view."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.raw = TrackedTable(self.store, RAW, APPOINTMENT_RAW)
        self.stream = ChangeStream(spark, self.raw, STREAM)

    def full_refresh(self) -> str:
        """Rebuild the final table from the stored raw table."""
        return run_transform(self.store, RAW, transform_appointments, FINAL)

    def rebuild_and_reopen(self) -> str:
        """Rebuild the final table from the raw table as it stands after every
        commit so far, and restart the stream after the last of these.

        A commit that arrives meanwhile is left to the stream."""
        last = self.raw.last_commit()
        self.store.replace(FINAL, transform_appointments(self.raw.table(last)), schema=APPOINTMENT_FINAL)
        self.stream.open(after=last)
        return LOADED

    def _append(self, change_rows: DataFrame, label: str) -> None:
        rows = transform_appointments(net_inserts(change_rows, RAW_COLUMNS))
        self.store.append(FINAL, rows, label)

    def consume(self) -> None:
        self.stream.consume(self._append)

    def _correct(self, change_rows: DataFrame, label: str) -> None:
        """Make the final table hold, for every image that the changes touch, the
        copies that the raw table now gives.

        The target state is compared, not the changes, so a repeated batch, or the
        deletion of a row that the raw table never held, changes nothing.
        """
        upto = change_rows.agg(F.max("commit_seq")).first()[0]
        if upto is None or self.store.current(FINAL)[1] == label:
            return
        touched = transform_appointments(change_rows.select(*RAW_COLUMNS)).select(_image()).distinct().checkpoint()
        raw = transform_appointments(self.raw.table(max(int(upto), self.raw.base_commit())))
        stored = self.final().withColumn("_file", F.input_file_name())
        counts = (
            _of_images(raw, touched).select("*", F.lit(None).cast("string").alias("_file"), F.lit(1).alias("_new"))
            .unionByName(_of_images(stored, touched).withColumn("_new", F.lit(0)))
            .groupBy(*FINAL_COLUMNS)
            .agg(F.sum("_new").alias("_new"), F.sum(1 - F.col("_new")).alias("_old"), F.collect_set("_file").alias("_files"))
            .filter("_new <> _old").checkpoint()
        )
        # Missing copies are added; only surplus ones cost a rewrite of their files.
        surplus = counts.filter("_new < _old")
        files = [r[0] for r in surplus.select(F.explode("_files")).distinct().collect()]
        rows = expand_counts(counts.filter("_new > _old").withColumn("_n", F.col("_new") - F.col("_old"))
                             .select(*FINAL_COLUMNS, "_n"), "_n")
        if files:
            read = self.spark.read.schema(APPOINTMENT_FINAL).parquet(*[unquote(f) for f in files])
            kept = _without(read, surplus)
            left = expand_counts(surplus.select(*FINAL_COLUMNS, F.col("_new").alias("_n")), "_n")
            rows = kept.unionByName(left).unionByName(rows)
        self.store.replace_files(FINAL, rows, files, tag=label)

    def sync(self) -> None:
        """Consume every pending commit, so that the final table matches the raw table."""
        self.stream.consume(self._correct)

    def reset(self) -> DataFrame:
        """Drop the stream and empty the raw and final tables, keeping their columns.

        Returns one row per object with the rows discarded: those pending in the
        stream, and those of each table.
        """
        pending = self.stream.pending().count() if self.stream.is_open() else 0
        discarded = [(STREAM, pending), (RAW, self.raw.table().count()), (FINAL, self.final().count())]
        self.stream.drop()
        self.raw.truncate()
        self.store.truncate(FINAL)
        return self.spark.createDataFrame(discarded, DISCARDED)

    def define_dashboard(self) -> DataFrame:
        """Create the dashboard view over the final table, once."""
        self.store.publish(FINAL, f"{DASHBOARD_VIEW}_source")
        cols = ", ".join(FINAL_COLUMNS)
        self.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {DASHBOARD_VIEW} AS SELECT {cols} FROM {DASHBOARD_VIEW}_source"
        )
        return self.spark.table(DASHBOARD_VIEW)

    def final(self) -> DataFrame:
        return self.store.read(FINAL)


def _image() -> Column:
    """A short name of a final row, from all of its columns."""
    return F.xxhash64(*FINAL_COLUMNS).alias("_image")


def _of_images(rows: DataFrame, images: DataFrame) -> DataFrame:
    """The final rows whose short name is among the given ones."""
    return lookup_join(rows.withColumn("_image", _image()), images, "_image", "left_semi").drop("_image")


def _without(rows: DataFrame, outdated: DataFrame) -> DataFrame:
    """The final rows that equal none of the outdated ones in all columns."""
    gone = outdated.select(_image().alias("_gone"), F.struct(*FINAL_COLUMNS).alias("_row"))
    same = (_image() == F.col("_gone")) & F.struct(*FINAL_COLUMNS).eqNullSafe(F.col("_row"))
    return lookup_join(rows.select(*FINAL_COLUMNS), gone, same, "left_anti")


def pipeline_from(spark: SparkSession, folder: str, purpose: str) -> AppointmentPipeline:
    """A pipeline over the folder's raw snapshot and feed, the final table
    built from the snapshot, and the stream opened before the first commit."""
    p = AppointmentPipeline(spark, new_workspace(spark, purpose))
    p.raw.adopt(table_path(folder, "appointment_raw"), table_path(folder, "appointment_feed"))
    p.full_refresh()
    p.stream.open(after=0)
    return p


# -- reports over the final table ----------------------------------------------------
def _missed() -> F.Column:
    return F.sum(F.when(F.col("attendance_status") == "Missed", 1).otherwise(0)).cast("long")


def no_show_rate_by(final: DataFrame, column: str) -> DataFrame:
    return (
        final.groupBy(column)
        .agg(F.count(F.lit(1)).alias("appointments"), _missed().alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("appointments"))
    )


def attendance_by_sms(final: DataFrame) -> DataFrame:
    return final.groupBy("sms_received", "attendance_status").agg(F.count(F.lit(1)).alias("appointments"))


def waiting_days_distribution(final: DataFrame) -> DataFrame:
    return final.groupBy("waiting_days").agg(F.count(F.lit(1)).alias("appointments"), _missed().alias("missed"))


def daily_volume(final: DataFrame) -> DataFrame:
    return final.groupBy("appointment_date").agg(
        F.count(F.lit(1)).alias("appointments"),
        _missed().alias("missed"),
        F.countDistinct("patient_id").alias("distinct_patients"),
    )


def patient_summary(final: DataFrame) -> DataFrame:
    return final.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        _missed().alias("missed"),
        F.min("appointment_date").alias("first_date"),
        F.max("appointment_date").alias("last_date"),
    )


def waiting_days_quantiles(final: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of waiting days per age group
    (rank error at most 1/accuracy of the group's size)."""
    q = F.percentile_approx("waiting_days", [0.5, 0.9], accuracy)
    return final.groupBy("age_group").agg(q.alias("_q")).select(
        "age_group", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def distinct_patients_by_neighborhood(final: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per neighbourhood."""
    return distinct_estimate(final, ["neighborhood"], "patient_id", "distinct_patients", rsd)


def row_counts(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows of the current raw table and of the final table, without
    materialising either: both are sums of per-image counts."""
    raw_counts = (
        raw.select(*RAW_COLUMNS, F.lit(1).alias("_d"))
        .unionByName(feed.select(*RAW_COLUMNS, F.when(F.col("change_action") == "INSERT", 1)
                                 .when(F.col("change_action") == "DELETE", -1).otherwise(0).alias("_d")))
        .groupBy(*RAW_COLUMNS)
        .agg(F.sum("_d").alias("_n"))
    )
    current = raw_counts.agg(
        F.coalesce(F.sum(F.greatest(F.col("_n"), F.lit(0))), F.lit(0)).cast("long").alias("row_count")
    ).select(F.lit("appointment_raw").alias("table_name"), "row_count")
    final_parts = raw.select(F.lit(1).cast("long").alias("_c")).unionByName(
        net_scores(feed, RAW_COLUMNS).select(F.greatest(F.col("_score"), F.lit(0)).cast("long").alias("_c"))
    )
    final = final_parts.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count")).select(
        F.lit("appointment_final").alias("table_name"), "row_count"
    )
    return current.unionByName(final)


def id_lengths(ids: DataFrame, table_name: str) -> DataFrame:
    """One row about a table's patient ids (the only column of ``ids``) and their declared length."""
    length = F.length(ids.columns[0])
    return ids.agg(
        F.count(F.lit(1)).alias("rows_checked"), F.max(length).cast("long").alias("longest"),
        F.count_if(length > PATIENT_ID_MAX_LENGTH).alias("too_long"),
    ).select(F.lit(table_name).alias("table_name"), "rows_checked", "longest", "too_long")


def schema_check(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Whether the patient ids of the current raw table, and those that the incremental
    run means to leave in the final table, keep their declared length."""
    return id_lengths(apply_changes(raw, feed, RAW_COLUMNS).select("patientid"), RAW).unionByName(
        id_lengths(final_rows(raw, feed).select("patient_id"), FINAL))


# -- jobs over a data folder -----------------------------------------------------
def _final(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return final_rows(t.appointment_raw, t.appointment_feed)


def appointments_full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    p = AppointmentPipeline(spark, new_workspace(spark, "appointments-full-refresh"))
    p.raw.adopt(table_path(folder, "appointment_raw"))
    status = p.full_refresh()
    if status != LOADED:
        raise RuntimeError(status)
    return p.final()


def appointments_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    p = pipeline_from(spark, folder, "appointments-incremental")
    p.consume()
    return p.final()


def appointments_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Define the dashboard view, run the incremental load, read the view."""
    tune(spark)
    p = pipeline_from(spark, folder, "appointments-dashboard")
    p.define_dashboard()
    p.consume()
    return spark.table(DASHBOARD_VIEW)


def appointments_rebuild_and_reopen_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    p = pipeline_from(spark, folder, "appointments-rebuild")
    p.rebuild_and_reopen()
    return p.final()


def appointments_final_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Carry every recorded commit, corrections and deletions too, into the final table."""
    tune(spark)
    p = pipeline_from(spark, folder, "appointments-sync")
    p.sync()
    return p.final()


def appointment_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start the workflow anew; returns what was discarded."""
    tune(spark)
    return pipeline_from(spark, folder, "appointments-reset").reset()


def appointment_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return schema_check(t.appointment_raw, t.appointment_feed)


def raw_final_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return row_counts(t.appointment_raw, t.appointment_feed)


def no_show_rate_by_age_group_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return no_show_rate_by(_final(spark, folder), "age_group")


def no_show_rate_by_neighborhood_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return no_show_rate_by(_final(spark, folder), "neighborhood")


def attendance_by_sms_reminder_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return attendance_by_sms(_final(spark, folder))


def waiting_days_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return waiting_days_distribution(_final(spark, folder))


def daily_appointment_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return daily_volume(_final(spark, folder))


def patient_attendance_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return patient_summary(_final(spark, folder))


def approx_waiting_days_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return waiting_days_quantiles(_final(spark, folder))


def approx_distinct_patients_by_neighborhood_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return distinct_patients_by_neighborhood(_final(spark, folder))


# -- SQL stating the results (DuckDB dialect, over the source tables) -----------
def transform_sql(rel: str) -> str:
    """The appointment transform in SQL, over a relation with the raw columns."""
    return f"""
SELECT patientid AS patient_id, appointmentid AS appointment_id, gender, age,
  CASE WHEN age < 18 THEN 'Children' WHEN age BETWEEN 18 AND 30 THEN 'Youth'
       WHEN age > 30 AND age < 60 THEN 'Adults' ELSE 'Senior Citizens' END AS age_group,
  scheduledday AS scheduled_date, CAST(appointmentday AS DATE) AS appointment_date,
  date_diff('day', CAST(scheduledday AS DATE), CAST(appointmentday AS DATE)) AS waiting_days,
  neighbourhood AS neighborhood,
  CASE WHEN scholarship = 1 THEN 'Yes' ELSE 'No' END AS scholarship,
  CASE WHEN hipertension = 1 THEN 'Yes' ELSE 'No' END AS hypertension,
  CASE WHEN diabetes = 1 THEN 'Yes' ELSE 'No' END AS diabetes,
  CASE WHEN alcoholism = 1 THEN 'Yes' ELSE 'No' END AS alcoholism,
  CASE WHEN handcap >= 1 THEN 'Yes' ELSE 'No' END AS handicap,
  CASE WHEN sms_received = 1 THEN 'Yes' ELSE 'No' END AS sms_received,
  no_show AS no_show_status,
  CASE WHEN no_show = 'Yes' THEN 'Missed' ELSE 'Visited' END AS attendance_status
FROM ({rel})
"""


_RAW_LIST = ", ".join(RAW_COLUMNS)
NET_INSERTS_SQL = f"""
SELECT {_RAW_LIST}
FROM (SELECT {_RAW_LIST},
             SUM(CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS score
      FROM appointment_feed GROUP BY ALL HAVING score > 0), range(score::BIGINT)
"""
FULL_REFRESH_SQL = transform_sql("SELECT * FROM appointment_raw")
FINAL_SQL = f"{FULL_REFRESH_SQL} UNION ALL {transform_sql(NET_INSERTS_SQL)}"
CURRENT_RAW_SQL = f"""
WITH u AS (
  SELECT {_RAW_LIST}, 1 AS d FROM appointment_raw
  UNION ALL
  SELECT {_RAW_LIST}, CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END FROM appointment_feed),
n AS (SELECT {_RAW_LIST}, SUM(d) AS n FROM u GROUP BY ALL HAVING SUM(d) > 0)
SELECT {_RAW_LIST} FROM n, range(n::BIGINT)
"""
REBUILD_SQL = transform_sql(CURRENT_RAW_SQL)
ROW_COUNTS_SQL = f"""
SELECT 'appointment_raw' AS table_name, (SELECT COUNT(*) FROM ({CURRENT_RAW_SQL})) AS row_count
UNION ALL
SELECT 'appointment_final', (SELECT COUNT(*) FROM ({FINAL_SQL}))
"""
RESET_SQL = f"""
SELECT '{STREAM}' AS object_name, (SELECT COALESCE(SUM(ABS(n)), 0)::BIGINT FROM (
  SELECT SUM(CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS n
  FROM appointment_feed GROUP BY {_RAW_LIST})) AS discarded_rows
UNION ALL SELECT '{RAW}', (SELECT COUNT(*) FROM ({CURRENT_RAW_SQL}))
UNION ALL SELECT '{FINAL}', (SELECT COUNT(*) FROM appointment_raw)
"""
SCHEMA_CHECK_SQL = f"""
SELECT '{RAW}' AS table_name, COUNT(*) AS rows_checked, MAX(length(patientid)) AS longest,
       COUNT(*) FILTER (WHERE length(patientid) > {PATIENT_ID_MAX_LENGTH}) AS too_long FROM ({CURRENT_RAW_SQL})
UNION ALL
SELECT '{FINAL}', COUNT(*), MAX(length(patient_id)), COUNT(*) FILTER (WHERE length(patient_id) > {PATIENT_ID_MAX_LENGTH})
FROM ({FINAL_SQL})
"""
NO_SHOW_BY_AGE_GROUP_SQL = f"""
SELECT age_group, COUNT(*) AS appointments, SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) AS missed,
       SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) / COUNT(*) AS missed_share
FROM ({FINAL_SQL}) GROUP BY age_group
"""
NO_SHOW_BY_NEIGHBORHOOD_SQL = f"""
SELECT neighborhood, COUNT(*) AS appointments, SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) AS missed,
       SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) / COUNT(*) AS missed_share
FROM ({FINAL_SQL}) GROUP BY neighborhood
"""
ATTENDANCE_BY_SMS_SQL = f"""
SELECT sms_received, attendance_status, COUNT(*) AS appointments FROM ({FINAL_SQL}) GROUP BY ALL
"""
WAITING_DAYS_DISTRIBUTION_SQL = f"""
SELECT waiting_days, COUNT(*) AS appointments, SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) AS missed
FROM ({FINAL_SQL}) GROUP BY waiting_days
"""
DAILY_VOLUME_SQL = f"""
SELECT appointment_date, COUNT(*) AS appointments,
       SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) AS missed,
       COUNT(DISTINCT patient_id) AS distinct_patients
FROM ({FINAL_SQL}) GROUP BY appointment_date
"""
PATIENT_SUMMARY_SQL = f"""
SELECT patient_id, COUNT(*) AS appointments, SUM(CASE WHEN attendance_status = 'Missed' THEN 1 ELSE 0 END) AS missed,
       MIN(appointment_date) AS first_date, MAX(appointment_date) AS last_date
FROM ({FINAL_SQL}) GROUP BY patient_id
"""
