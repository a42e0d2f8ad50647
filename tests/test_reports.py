"""Appointment reports, stage status and stream descriptions on hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

from cairn.operators.limits import preview
from cairn.operators.multiset import net_changes, pending_counts, tagged_difference
from cairn.plans import appointments as ap
from cairn.plans.changes import with_update_flag
from cairn.plans.store_sales import store_revenue
from cairn.sources.store import TableStore
from cairn.streaming.ingest import ingest_status, quarantine, stage_listing
from helpers import rows

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def final(spark):
    return spark.createDataFrame([
        ("p1", D1, "Youth", "North", "Yes", 2, "Missed"),
        ("p1", D2, "Youth", "North", "Yes", 2, "Visited"),
        ("p2", D1, "Adults", None, "No", 0, "Missed"),
        (None, D1, "Adults", "North", "No", None, "Visited"),
        ("p1", D1, "Youth", "South", "Yes", 2, "Missed"),
    ], "patient_id string, appointment_date date, age_group string, neighborhood string, sms_received string, "
       "waiting_days bigint, attendance_status string")


def test_no_show_rates(spark):
    assert rows(ap.no_show_rate_by(final(spark), "age_group")) == [("Adults", 2, 1, 0.5), ("Youth", 3, 2, 2 / 3)]
    assert rows(ap.no_show_rate_by(final(spark), "neighborhood")) == [(None, 1, 1, 1.0), ("North", 3, 1, 1 / 3), ("South", 1, 1, 1.0)]


def test_attendance_and_waiting_days(spark):
    assert rows(ap.attendance_by_sms(final(spark))) == [
        ("No", "Missed", 1), ("No", "Visited", 1), ("Yes", "Missed", 2), ("Yes", "Visited", 1)]
    assert rows(ap.waiting_days_distribution(final(spark))) == [(None, 1, 0), (0, 1, 1), (2, 3, 2)]


def test_daily_volume_and_patients(spark):
    assert rows(ap.daily_volume(final(spark))) == [(D1, 4, 3, 2), (D2, 1, 0, 1)]
    assert rows(ap.patient_summary(final(spark))) == [(None, 1, 0, D1, D1), ("p1", 3, 2, D1, D2), ("p2", 1, 1, D1, D1)]


def raw(spark, ids):
    return spark.createDataFrame([(i, *[None] * 13) for i in ids], ap.APPOINTMENT_RAW)


def test_row_counts_of_raw_and_final(spark):
    changes = [("INSERT", "c"), ("INSERT", "c"), ("DELETE", "a"), ("DELETE", "gone"), ("INSERT", "d"), ("DELETE", "d")]
    columns = StructType([*ap.APPOINTMENT_RAW.fields, StructField("change_action", StringType())])
    feed = spark.createDataFrame([(i, *[None] * 13, action) for action, i in changes], columns)
    got = {r[0]: r[1] for r in ap.row_counts(raw(spark, "aab"), feed).collect()}
    # Raw: a, b and c twice.  Final: the three stored rows, and c twice.
    assert sorted(got.values()) == [4, 5]


def test_rebuild_follows_every_commit(spark, workspace):
    p = ap.AppointmentPipeline(spark, workspace)
    p.raw.create()
    p.raw.append_rows(raw(spark, ["a", "b"]))
    p.full_refresh()
    p.raw.append_rows(raw(spark, ["c"]))
    assert p.rebuild_and_reopen() == ap.LOADED
    assert rows(p.final().select("patient_id")) == [("a",), ("b",), ("c",)]
    assert p.stream.pending().count() == 0
    p.raw.append_rows(raw(spark, ["d"]))
    p.consume()
    assert p.final().count() == 4


LINES = [("a.csv", 1, "header"), ("a.csv", 2, "é,1"), ("a.csv", 3, ""), ("b.csv", 1, "h"), ("b.csv", 2, "\r")]


def test_stage_listing_and_status(spark, workspace):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    assert rows(stage_listing(lines)) == [("a.csv", 3, 7 + 5 + 1), ("b.csv", 2, 2 + 2)]
    history = spark.createDataFrame([("b.csv", None, 9), ("old.csv", None, 4)], "file_name string, loaded_at timestamp_ntz, rows_loaded bigint")
    assert rows(ingest_status(lines, history)) == [
        ("a.csv", True, False, None, 1), ("b.csv", True, True, 9, 0), ("old.csv", False, True, 4, None)]
    assert rows(quarantine(TableStore(spark, workspace), lines)) == [("a.csv", 2, "é,1", "field_count")]


FEED = [("INSERT", 1, "new"), ("DELETE", 1, "old"), ("INSERT", 2, "x"), ("INSERT", 2, "x"), ("DELETE", None, "n"), ("INSERT", None, "m"),
        ("INSERT", 3, "y"), ("DELETE", 3, "y")]


def test_pending_changes_and_update_flag(spark):
    feed = spark.createDataFrame(FEED, "change_action string, id bigint, product string")
    assert rows(pending_counts(feed, ["id", "product"])) == [("DELETE", 2), ("INSERT", 4)]
    assert rows(with_update_flag(net_changes(feed, ["id", "product"]))) == [
        (None, "m", "INSERT", False), (None, "n", "DELETE", False), (1, "new", "INSERT", True), (1, "old", "DELETE", True),
        (2, "x", "INSERT", False), (2, "x", "INSERT", False)]


def test_differences_and_preview(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "v int")
    assert rows(tagged_difference(a, b, ["v"], ("left", "right"), "side")) == [(1, "left"), (2, "left"), (3, "right")]
    assert rows(preview(a, 2, ["v"])) == [(None,), (1,)] and preview(a, 3).count() == 3 and preview(a, 9).count() == 4


def test_store_revenue(spark):
    sales = spark.createDataFrame([
        (1, "a", 2.0, 3.0, 1), (1, "a", -1.0, 1.0, 1), (2, "b", None, 1.0, 1), (3, "c", 4.0, None, 2), (4, "d", 1.0, 1.0, None),
        (5, "e", 1.0, 1.0, 9), (6, "f", 5.0, 1.0, 3)], "id int, product string, price double, amount double, store_id bigint")
    stores = spark.createDataFrame(
        [(1, "x", 2), (1, "x", 2), (2, None, 0), (3, "y", 0), (3, "z", None), (4, "w", 1)], "store_id bigint, location string, employees bigint")
    assert rows(store_revenue(sales, stores)) == [
        (1, "x", 2, 6, 10.0, 5.0), (2, None, 0, 1, None, None), (3, "y", 0, 1, 5.0, None), (3, "z", None, 1, 5.0, None)]
