"""No-show risk: learn the chance that an appointment is missed, score upcoming ones.

The model is a logistic regression over the appointment's raw attributes:
flags, age, waiting days, the scheduling hour and the appointment weekday,
with gender and neighbourhood hashed into a fixed-width vector (no vocabulary
to collect, so any number of neighbourhoods fits).  Training runs on Spark
MLlib, whose gradient steps are distributed aggregations.

Appointments on or before the latest scheduling time in the data are history
(labelled: missed when ``no_show`` is exactly ``Yes``); later ones are
*upcoming* and get a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import tune
from cairn.functions.appointments import days_between
from cairn.operators.multiset import apply_changes
from cairn.schemas import APPOINTMENT_RAW
from cairn.sources.tables import Tables

NUMERIC = [
    "age_known", "age_value", "waiting", "scholarship_on", "hypertension_on", "diabetes_on",
    "alcoholism_on", "handicap_on", "sms_on", "scheduled_hour", "weekday",
]
CATEGORICAL = ["gender_value", "neighbourhood_value"]
HASH_WIDTH = 1 << 10


def model_inputs(raw: DataFrame) -> DataFrame:
    """Raw appointment rows plus numeric and categorical model inputs."""
    c = F.col

    def flag(name: str) -> F.Column:
        return F.coalesce((c(name) == 1).cast("double"), F.lit(0.0))

    return raw.select(
        "*",
        c("age").isNotNull().cast("double").alias("age_known"),
        F.coalesce(c("age").cast("double"), F.lit(0.0)).alias("age_value"),
        F.coalesce(days_between(c("scheduledday"), c("appointmentday")).cast("double"), F.lit(0.0)).alias("waiting"),
        flag("scholarship").alias("scholarship_on"),
        flag("hipertension").alias("hypertension_on"),
        flag("diabetes").alias("diabetes_on"),
        flag("alcoholism").alias("alcoholism_on"),
        F.coalesce((c("handcap") >= 1).cast("double"), F.lit(0.0)).alias("handicap_on"),
        flag("sms_received").alias("sms_on"),
        F.coalesce(F.hour("scheduledday").cast("double"), F.lit(0.0)).alias("scheduled_hour"),
        F.coalesce(F.dayofweek("appointmentday").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(c("gender"), F.lit("")).alias("gender_value"),
        F.coalesce(c("neighbourhood"), F.lit("")).alias("neighbourhood_value"),
    )


def missed_label(raw: DataFrame) -> DataFrame:
    return raw.withColumn("label", (F.col("no_show") == "Yes").cast("double")).fillna({"label": 0.0})


def train(history: DataFrame, max_iter: int = 25, reg: float = 0.001, tol: float = 1e-4) -> PipelineModel:
    """Fit the model on labelled rows (a ``label`` column of 0/1)."""
    hasher = FeatureHasher(
        inputCols=NUMERIC + CATEGORICAL, outputCol="features",
        categoricalCols=CATEGORICAL, numFeatures=HASH_WIDTH,
    )
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, tol=tol, standardization=True)
    data = model_inputs(history).persist()
    try:
        return Pipeline(stages=[hasher, lr]).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``missed_probability``."""
    scored = model.transform(model_inputs(rows))
    return scored.withColumn("missed_probability", vector_to_array("probability")[1])


def no_show_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on past appointments of the current raw table; score upcoming ones."""
    tune(spark)
    t = Tables(spark, folder)
    raw = apply_changes(t.appointment_raw, t.appointment_feed, APPOINTMENT_RAW.names)
    as_of = raw.agg(F.max("scheduledday")).collect()[0][0]
    past = raw.filter(F.col("appointmentday") <= F.lit(as_of))
    upcoming = raw.filter(F.col("appointmentday") > F.lit(as_of))
    model = train(missed_label(past))
    return score(model, upcoming).select(
        F.col("patientid").alias("patient_id"),
        F.col("appointmentid").alias("appointment_id"),
        F.to_date("appointmentday").alias("appointment_date"),
        "missed_probability",
    )
