"""Column rules of the appointment transform, as built-in Spark expressions.

Every rule ends in an ELSE, so NULL inputs fall into the last label: a NULL
age is ``Senior Citizens``, a NULL flag ``No`` and a NULL no-show ``Visited``.
Comparisons are exact: ``YES`` is not ``Yes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.schemas import APPOINTMENT_FINAL


def age_group(age: Column) -> Column:
    """Under 18 Children; 18 to 30 Youth; over 30 and under 60 Adults; else Senior Citizens."""
    return (
        F.when(age < 18, "Children")
        .when(age.between(18, 30), "Youth")
        .when((age > 30) & (age < 60), "Adults")
        .otherwise("Senior Citizens")
    )


def flag_label(flag: Column) -> Column:
    """'Yes' when the flag is exactly 1, else 'No'."""
    return F.when(flag == 1, "Yes").otherwise("No")


def threshold_label(value: Column, threshold: int = 1) -> Column:
    """'Yes' when the value is at least ``threshold``, else 'No'."""
    return F.when(value >= threshold, "Yes").otherwise("No")


def attendance_status(no_show: Column) -> Column:
    """'Missed' when no_show is exactly 'Yes', else 'Visited'."""
    return F.when(no_show == "Yes", "Missed").otherwise("Visited")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; may be
    zero or negative, NULL when either is NULL."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def transform_appointments(raw: DataFrame) -> DataFrame:
    """Map 14 raw appointment columns to the 17 final ones, one row per row."""
    c = F.col
    out = raw.select(
        c("patientid").alias("patient_id"),
        c("appointmentid").alias("appointment_id"),
        c("gender"),
        c("age"),
        age_group(c("age")).alias("age_group"),
        c("scheduledday").alias("scheduled_date"),
        F.to_date(c("appointmentday")).alias("appointment_date"),
        days_between(c("scheduledday"), c("appointmentday")).alias("waiting_days"),
        c("neighbourhood").alias("neighborhood"),
        flag_label(c("scholarship")).alias("scholarship"),
        flag_label(c("hipertension")).alias("hypertension"),
        flag_label(c("diabetes")).alias("diabetes"),
        flag_label(c("alcoholism")).alias("alcoholism"),
        threshold_label(c("handcap"), 1).alias("handicap"),
        flag_label(c("sms_received")).alias("sms_received"),
        c("no_show").alias("no_show_status"),
        attendance_status(c("no_show")).alias("attendance_status"),
    )
    return out.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in APPOINTMENT_FINAL.fields]
    )
