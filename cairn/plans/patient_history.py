"""Each patient's attendance record as it was known when an appointment was booked.

These features train and feed a no-show model without looking ahead: an
appointment sees only what happened on days before its booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.config import tune
from cairn.operators.multiset import distinct_after
from cairn.plans.appointments import CURRENT_RAW_SQL, RAW_COLUMNS
from cairn.sources.tables import Tables


def _missed() -> Column:
    return F.coalesce(F.col("no_show") == "Yes", F.lit(False))


def _records(visits: DataFrame) -> DataFrame:
    """Per patient and booking day: what happened on earlier days.

    Appointments are counted by day first, so the running sums of a patient with
    very many appointments go over days, not over appointments.
    """
    known = visits.filter(F.col("patientid").isNotNull())
    attended = known.filter(F.col("_visit").isNotNull()).groupBy("patientid", F.col("_visit").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_missed().cast("long")).alias("_m"))
    booked = known.filter(F.col("_booked").isNotNull()).select("patientid", F.col("_booked").alias("_day")).distinct()
    days = attended.join(booked.withColumn("_asked", F.lit(True)), ["patientid", "_day"], "full_outer")
    before = Window.partitionBy("patientid").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    visited = F.col("_n").isNotNull()
    days = days.withColumn("_prior", F.last(F.when(visited, F.col("_day")), ignorenulls=True).over(before))
    days = days.select(
        "patientid", "_day", "_asked", F.sum("_n").over(before).alias("_earlier"), F.sum("_m").over(before).alias("_earlier_missed"),
        F.last(F.when(visited, F.struct("_day", "_n", "_prior")), ignorenulls=True).over(before).alias("_last"))
    return days.filter("_asked").drop("_asked")


def no_show_history_features(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """One row for each distinct appointment of the raw table after all changes.

    Its history is every other appointment of the patient on a day before its own
    booking day.  Without a patient or a booking day there is no history.
    """
    visits = distinct_after(raw, feed, RAW_COLUMNS).select(
        "*", F.to_date("appointmentday").alias("_visit"), F.to_date("scheduledday").alias("_booked"))
    records = _records(visits).select(
        F.col("patientid").alias("_patient"), "_day", "_earlier", "_earlier_missed", "_last")
    found = visits.join(records, (F.col("patientid") == F.col("_patient")) & (F.col("_booked") == F.col("_day")), "left")
    # An appointment dated before its own booking stands in the sums, and is taken out again.
    own = F.coalesce((F.col("_visit") < F.col("_booked")) & F.col("patientid").isNotNull(), F.lit(False))
    alone = own & (F.col("_last._day") == F.col("_visit")) & (F.col("_last._n") == 1)
    last = F.when(alone, F.col("_last._prior")).otherwise(F.col("_last._day"))
    return found.select(
        "patientid", "appointmentid", "scheduledday", "appointmentday",
        (F.coalesce("_earlier", F.lit(0)) - own.cast("long")).alias("earlier_appointments"),
        (F.coalesce("_earlier_missed", F.lit(0)) - (own & _missed()).cast("long")).alias("earlier_missed"),
        F.datediff("_booked", last).cast("long").alias("days_since_last"),
        _missed().alias("missed"))


def no_show_history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return no_show_history_features(t.appointment_raw, t.appointment_feed)


# States the result (DuckDB dialect) by comparing each appointment with all others of the patient.
NO_SHOW_HISTORY_FEATURES_SQL = f"""
WITH v AS MATERIALIZED (SELECT *, row_number() OVER () AS k FROM (SELECT DISTINCT * FROM ({CURRENT_RAW_SQL})))
SELECT a.patientid, a.appointmentid, a.scheduledday, a.appointmentday, COUNT(b.k) AS earlier_appointments,
       COUNT(b.k) FILTER (WHERE b.no_show = 'Yes') AS earlier_missed,
       date_diff('day', MAX(CAST(b.appointmentday AS DATE)), CAST(a.scheduledday AS DATE)) AS days_since_last,
       COALESCE(a.no_show = 'Yes', false) AS missed
FROM v a LEFT JOIN v b ON a.patientid = b.patientid AND a.k <> b.k AND CAST(b.appointmentday AS DATE) < CAST(a.scheduledday AS DATE)
GROUP BY a.k, a.patientid, a.appointmentid, a.scheduledday, a.appointmentday, a.no_show
"""
