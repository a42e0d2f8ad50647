"""The appointment final table kept in step with corrections, and the workflow reset (rows made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cairn.functions.appointments import transform_appointments
from cairn.plans import appointments as ap
from cairn.plans.patient_history import no_show_history_features
from cairn.schemas import APPOINTMENT_FEED
from cairn.streaming.change_stream import StopAfterWrite
from helpers import rows

DAY = dt.datetime(2024, 5, 1, 9)


def visit(patient, number, handcap=0, no_show="No", booked=DAY, on=DAY):
    return (patient, number, "F", booked, on, 40, "North", 0, 0, 0, 0, handcap, 0, no_show)


def raw(spark, visits):
    return spark.createDataFrame(visits, ap.APPOINTMENT_RAW)


def feed(spark, changes):
    return spark.createDataFrame([(seq, action, DAY, *row) for seq, action, row in changes], APPOINTMENT_FEED)


@pytest.fixture()
def pipeline(spark, workspace):
    """Two stored files: one holds patients a and b, the other c twice and d."""
    p = ap.AppointmentPipeline(spark, workspace)
    p.raw.create()
    p.raw.append_rows(raw(spark, [visit("a", 1), visit("b", 2)]).coalesce(1))
    p.raw.append_rows(raw(spark, [visit("c", 3), visit("c", 3), visit("d", 4, handcap=1)]).coalesce(1))
    p.store.create(ap.FINAL, ap.APPOINTMENT_FINAL)
    for patients in ("ab", "cd"):
        part = p.raw.table().filter(ap.F.col("patientid").isin(list(patients))).coalesce(1)
        p.store.append(ap.FINAL, transform_appointments(part), patients)
    p.stream.open()
    return p


def in_step(p):
    return rows(p.final()) == rows(transform_appointments(p.raw.table()))


def files(p):
    return {f for f in p.final().inputFiles()}


def deliver(p, changes, label="late"):
    first = p.raw.last_commit() + 1
    p.raw.deliver(feed(p.spark, [(first + n, action, row) for n, action, row in changes]), label)


def test_sync_rewrites_only_files_with_outdated_rows(pipeline):
    p = pipeline
    kept = {f for f in files(p) if "p-ab~" in f}
    assert kept
    deliver(p, [(0, "DELETE", visit("c", 3)), (1, "DELETE", visit("d", 4, handcap=1)), (1, "INSERT", visit("d", 4, no_show="Yes")),
                (2, "INSERT", visit(None, None))])
    p.sync()
    assert in_step(p) and p.final().count() == 5
    assert kept <= files(p) and not any("p-cd~" in f for f in files(p))
    assert p.stream.pending().count() == 0
    before = rows(p.final())
    p.sync()
    assert rows(p.final()) == before


def test_sync_ignores_deletes_of_absent_rows(pipeline):
    p = pipeline
    before = files(p)
    # Both have the same final row as patient d's stored appointment, but another raw row.
    deliver(p, [(0, "DELETE", visit("d", 4, handcap=2)), (1, "DELETE", visit("gone", 9))])
    p.sync()
    assert in_step(p) and before <= files(p)


def test_sync_after_a_stop_applies_changes_once(pipeline):
    p = pipeline
    deliver(p, [(0, "DELETE", visit("c", 3)), (0, "INSERT", visit("e", 5)), (0, "INSERT", visit("e", 5))])
    with pytest.raises(Exception, match=StopAfterWrite.__name__):
        p.stream.consume(p._correct, stop_after_write=True)
    p.sync()
    assert in_step(p) and p.final().filter("patient_id = 'e'").count() == 2


def test_replace_files_refuses_bucketed_tables(spark, pipeline):
    store = pipeline.store
    store.create_bucketed("spread", ap.APPOINTMENT_RAW, "patientid", 4)
    with pytest.raises(ValueError, match="buckets"):
        store.replace_files("spread", raw(spark, [visit("a", 1)]), [])


def test_reset_discards_everything(pipeline):
    p = pipeline
    deliver(p, [(0, "INSERT", visit("e", 5)), (1, "DELETE", visit("a", 1))])
    assert rows(p.reset()) == [("appointment_final", 5), ("appointment_raw", 5), ("hospital_stream", 2)]
    assert p.raw.table().count() == 0 and p.final().count() == 0
    assert p.final().schema == ap.APPOINTMENT_FINAL and p.raw.stored().schema == ap.APPOINTMENT_RAW
    for use in (p.stream.pending, p.sync):
        with pytest.raises(RuntimeError, match="not open"):
            use()
    assert rows(p.reset()) == [("appointment_final", 0), ("appointment_raw", 0), ("hospital_stream", 0)]
    p.stream.open()
    assert p.stream.pending().count() == 0


def test_schema_check_counts_code_points(spark):
    table = raw(spark, [visit("é" * 50, 1), visit(" " * 51, 2), visit(None, 3)])
    changes = feed(spark, [(1, "DELETE", visit(" " * 51, 2)), (1, "INSERT", visit("x" * 60, 2))])
    assert rows(ap.schema_check(table, changes)) == [("appointment_final", 4, 60, 2), ("appointment_raw", 3, 60, 1)]
    nothing = ap.schema_check(table.limit(0), changes.limit(0))
    assert rows(nothing) == [("appointment_final", 0, None, 0), ("appointment_raw", 0, None, 0)]


def test_history_features_match_pairwise_comparison(spark):
    rng = random.Random(5)
    visits = []
    for n in range(300):  # patient p0 holds a third of the appointments
        booked, on = (None if rng.random() < 0.05 else DAY + dt.timedelta(days=rng.randrange(12), hours=rng.randrange(14)) for _ in "xy")
        visits.append(visit(rng.choice(["p0", "p0", "p1", "P1", "p1 ", None]), n, no_show=rng.choice(["Yes", "No", "yes", None]), booked=booked, on=on))
    changes = [(1, "DELETE", visits[0]), (2, "INSERT", visits[1])]
    want = []
    for v in visits[1:]:
        earlier = [w for w in visits[1:] if w is not v and None not in (v[0], v[3], w[4]) and w[0] == v[0] and w[4].date() < v[3].date()]
        last = max((w[4].date() for w in earlier), default=None)
        want.append((v[0], v[1], v[3], v[4], len(earlier), sum(w[13] == "Yes" for w in earlier),
                     last and (v[3].date() - last).days, v[13] == "Yes"))
    got = no_show_history_features(raw(spark, [*visits, visits[2]]), feed(spark, changes))
    assert sorted(got.collect(), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
