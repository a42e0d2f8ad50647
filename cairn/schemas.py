"""Declared schemas of the tables the pipelines write.

Every column is nullable: the source tables declare no key or NOT NULL.
Whole numbers are ``bigint``, money from the retail star keeps its
``decimal(7,2)``, and timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(7,2)": DecimalType(7, 2),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for item in re.split(r",\s+", spec.strip()):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


MART = columns(
    "id bigint, customer_id string, first_name string, last_name string, "
    "item_id bigint, sold_sk bigint, sold_time_sk bigint, quantity bigint, "
    "price decimal(7,2), ticket_no bigint, date date, product_name string, "
    "category string, product_class string"
)

STAGED_SALES = columns(
    "id bigint, product string, price double, amount double, store_id bigint"
)
STORES = columns("store_id bigint, location string, employees bigint")
SALES_FINAL = columns(
    "id bigint, product string, price double, amount double, store_id bigint, "
    "location string, employees bigint"
)

APPOINTMENT_RAW = columns(
    "patientid string, appointmentid bigint, gender string, "
    "scheduledday timestamp_ntz, appointmentday timestamp_ntz, age bigint, "
    "neighbourhood string, scholarship bigint, hipertension bigint, "
    "diabetes bigint, alcoholism bigint, handcap bigint, sms_received bigint, "
    "no_show string"
)
# patientid is declared varchar(50) in the raw table.
PATIENT_ID_MAX_LENGTH = 50
# Declared lengths of text columns; every write keeps them.
MAX_LENGTHS = {"patientid": PATIENT_ID_MAX_LENGTH, "patient_id": PATIENT_ID_MAX_LENGTH}

APPOINTMENT_FINAL = columns(
    "patient_id string, appointment_id bigint, gender string, age bigint, "
    "age_group string, scheduled_date timestamp_ntz, appointment_date date, "
    "waiting_days bigint, neighborhood string, scholarship string, "
    "hypertension string, diabetes string, alcoholism string, handicap string, "
    "sms_received string, no_show_status string, attendance_status string"
)

# Change feeds: one row per changed row image, grouped into commits.
FEED_COLUMNS = ["commit_seq", "change_action", "committed_at"]


def feed_schema(table: StructType) -> StructType:
    header = columns(
        "commit_seq bigint, change_action string, committed_at timestamp_ntz"
    )
    return StructType(header.fields + table.fields)


STAGED_SALES_FEED = feed_schema(STAGED_SALES)
APPOINTMENT_FEED = feed_schema(APPOINTMENT_RAW)

LOADED_FILES = columns(
    "file_name string, loaded_at timestamp_ntz, rows_loaded bigint"
)
STAGE_LINES = columns("file_name string, line_no bigint, line string")
SALES_HISTORY = columns(
    "id bigint, product string, price double, amount double, store_id bigint, "
    "copies bigint, from_commit bigint, to_commit bigint"
)
MERGE_REPORT = columns(
    "first_commit bigint, last_commit bigint, updated_rows bigint, inserted_rows bigint, final_rows bigint, "
    "buckets_total bigint, buckets_read bigint, buckets_rewritten bigint"
)
FILE_STATUS = columns("file_name string, data_rows bigint, first_bad_line bigint, first_bad_reason string")
DISCARDED = columns("object_name string, discarded_rows bigint")
QUARANTINE = columns(
    "file_name string, line_no bigint, line string, reason string"
)
