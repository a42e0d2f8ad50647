"""Appointment pipeline, file ingestion, feed checks and the risk model."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.plans import appointments as ap
from cairn.plans.changes import feed_findings
from cairn.plans.ingest import BadLiteralError, SAMPLE_APPOINTMENTS, load_folder, typed_literals
from cairn.plans.risk_model import missed_label, score, train
from cairn.schemas import APPOINTMENT_RAW
from cairn.streaming.ingest import FileIngest, LoadError, stage_lines
from helpers import rows

HEADER = "patientid,appointmentid,gender,scheduledday,appointmentday,age,neighbourhood,scholarship,hipertension,diabetes,alcoholism,handcap,sms_received,no_show"


def line(pid, appt, no_show="No"):
    """A made-up appointment line for these tests."""
    return f"{pid},{appt},F,2024-05-01 10:00:00,2024-05-03,40,CENTRAL,0,0,0,0,0,1,{no_show}"


def stage(spark, files):
    data = [(f, i + 1, ln) for f, ls in files.items() for i, ln in enumerate(ls)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def pipeline(spark, workspace):
    p = ap.AppointmentPipeline(spark, workspace)
    p.raw.create()
    return p


def test_full_refresh_incremental_and_dashboard(spark, workspace):
    p = pipeline(spark, workspace)
    p.raw.append_rows(typed_literals(spark, SAMPLE_APPOINTMENTS))
    assert p.full_refresh() == "Data Loaded Successfully"
    assert p.final().schema == ap.APPOINTMENT_FINAL
    p.stream.open()
    view = p.define_dashboard()
    assert view.count() == 1
    p.raw.append_rows(typed_literals(spark, [("P3", "7", "M", "2024-07-01", "2024-07-02", "70", "X",
                                              "0", "0", "0", "0", "2", "0", "Yes")]))
    p.consume()
    assert spark.table(ap.DASHBOARD_VIEW).count() == 2  # later writes show through the view
    new = spark.table(ap.DASHBOARD_VIEW).filter("patient_id = 'P3'").collect()[0]
    assert (new["age_group"], new["handicap"], new["attendance_status"]) == ("Senior Citizens", "Yes", "Missed")
    p.consume()  # nothing pending: nothing added
    assert p.final().count() == 2


def test_literal_rows_fail_whole(spark):
    bad = [SAMPLE_APPOINTMENTS[0], ("P", "x1", "F", "2024-05-01", "2024-05-02", "1", "N",
                                     "0", "0", "0", "0", "0", "0", "No")]
    with pytest.raises(BadLiteralError):
        typed_literals(spark, bad)


def test_pipe_refresh_loads_each_file_once(spark, workspace):
    p = pipeline(spark, workspace)
    ingest = FileIngest(p.store, p.raw)
    ingest.create_history()
    # Made-up staged files for this test; one holds a malformed line.
    files = {
        "a.csv": [HEADER, line("P1", 1), line("P2", 2)],
        "b.csv": [HEADER, line("P3", 3), "P4,4,F,2024-05-01", ""],
        "c.csv": [HEADER],
    }
    assert rows(ingest.refresh(stage(spark, files))) == [
        ("a.csv", 2, None, None), ("b.csv", 2, 3, "field_count"), ("c.csv", 0, None, None)]
    assert p.raw.stored().count() == 2
    assert rows(ingest.refresh(stage(spark, files)).select("file_name")) == [("b.csv",)] and p.raw.stored().count() == 2
    files["d.csv"] = [HEADER, line("P5", 5)]
    ingest.refresh(stage(spark, files))
    assert p.raw.stored().count() == 3
    assert rows(ingest.loaded().select("file_name", "rows_loaded")) == [("a.csv", 2), ("c.csv", 0), ("d.csv", 1)]
    # new raw rows are pending on the raw table's stream
    p.stream.open(after=0)
    assert p.stream.pending().count() == 3


@pytest.mark.parametrize("step", ["record", "_store_recorded", "_record"])
def test_interrupted_load_is_finished_once(spark, workspace, monkeypatch, step):
    """Stopped before the change rows, the raw rows or the history are written."""
    p = pipeline(spark, workspace)
    ingest = FileIngest(p.store, p.raw)
    ingest.create_history()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ingest if step == "_record" else p.raw, step, stop)
        ingest.refresh(stage(spark, {"a.csv": [HEADER, line("P1", 1), line("P2", 2)], "b.csv": [HEADER, line("P3", 3)]}))
    # One file left the stage meanwhile; it counts as loaded only if its rows are there.
    ingest.refresh(stage(spark, {"a.csv": [HEADER, line("P1", 1), line("P2", 2)]}))
    found = [("a.csv", 2)] if step == "record" else [("a.csv", 2), ("b.csv", 1)]
    assert rows(ingest.loaded().select("file_name", "rows_loaded")) == found
    assert p.raw.stored().count() == p.raw.changes().count() == sum(n for _, n in found)


def test_large_files_are_read_in_blocks(spark, workspace, tmp_path):
    # Made-up files: many times larger than a block, of one line without an end, and with a bad last line.
    big = [line(f"P{i}", i) for i in range(3000)]
    (tmp_path / "big.csv").write_text("\n".join([HEADER, *big, big[7]]) + "\n")
    (tmp_path / "header.csv").write_text("whatever")
    (tmp_path / "bad.csv").write_text("\n".join([HEADER, "", *big, "P1,2"]) + "\n")
    (tmp_path / "odd.csv").write_bytes(f"\ufeff\n{line('é' * 50, 1)}\r\n\n{line('P,1', 2).replace('P,1', chr(34) + 'P,1' + chr(34))}".encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = stage_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        numbers = lines.filter("file_name like '%big.csv'").orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in numbers] == list(enumerate([HEADER, *big, big[7]], 1))
        ingest = load_folder(spark, workspace, str(tmp_path))
        assert ingest.raw.stored().count() == 3003
        assert rows(ingest.store.read(ingest.status).filter("first_bad_line > 0").select("first_bad_line", "first_bad_reason")) == [
            (3003, "field_count")]
        assert sorted(r.rows_loaded for r in ingest.loaded().collect()) == [0, 2, 3001]
        assert load_folder(spark, workspace, str(tmp_path)).raw.stored().count() == 3003
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_bulk_load_all_or_nothing(spark, workspace):
    p = pipeline(spark, workspace)
    ingest = FileIngest(p.store, p.raw)
    ingest.create_history()
    files = {"a.csv": [HEADER, line("P1", 1)], "b.csv": [HEADER, line("P2", 2), "P3,x,F,2024-05-01,2024-05-02,1,N,0,0,0,0,0,0,No"]}
    with pytest.raises(LoadError) as err:
        ingest.bulk_load(stage(spark, files))
    assert err.value.file_name == "b.csv" and err.value.line_no == 3
    assert p.raw.stored().count() == 0 and ingest.loaded().count() == 0
    del files["b.csv"]
    ingest.bulk_load(stage(spark, files))
    assert p.raw.stored().count() == 1


def brute_force_findings(base, feed, payload_idx, id_idx):
    counts = Counter(base)
    orphans = []
    by_commit = defaultdict(list)
    for r in feed:
        by_commit[r[0]].append(r)
    latest = None
    clock = []
    for seq in sorted(by_commit):
        commit = by_commit[seq]
        delta = Counter()
        for r in commit:
            img = tuple(r[i] for i in payload_idx)
            delta[img] += 1 if r[1] == "INSERT" else -1 if r[1] == "DELETE" else 0
        for img, d in delta.items():
            c = counts[img] + d
            if c < 0:
                orphans += [(seq, img[id_idx])] * (-c)
                c = 0
            counts[img] = c
        first = min(r[2] for r in commit)
        if latest is not None and first < latest:
            clock.append(seq)
        last = max(r[2] for r in commit)
        latest = last if latest is None else max(latest, last)
    return sorted(orphans, key=str), clock


def test_feed_consistency_matches_replay(spark, data_dir):
    folder = f"{data_dir}/odd"
    base = spark.read.parquet(f"{folder}/staged_sales.parquet")
    feed = spark.read.parquet(f"{folder}/staged_sales_feed.parquet")
    payload = ["id", "product", "price", "amount", "store_id"]
    got = feed_findings("f", base, feed, payload, "id").collect()
    want_orphans, want_clock = brute_force_findings(
        [tuple(r) for r in base.select(*payload).collect()],
        [tuple(r) for r in feed.select("commit_seq", "change_action", "committed_at", *payload).collect()],
        payload_idx=[3, 4, 5, 6, 7], id_idx=0,
    )
    assert sorted(((r["commit_seq"], r["id"]) for r in got if r["reason"] == "orphan_delete"), key=str) == want_orphans
    assert sorted(r["commit_seq"] for r in got if r["reason"] == "clock_behind") == want_clock


def test_risk_model_held_out(spark):
    rnd = random.Random(11)
    data = []
    for i in range(3000):
        sms = rnd.randint(0, 1)
        wait = rnd.randint(0, 60)
        # Made-up appointments for this test: misses follow a planted rule plus noise.
        missed = (wait > 30 and sms == 0) != (rnd.random() < 0.1)
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        data.append((f"P{i}", i, "F", day, day + dt.timedelta(days=wait), rnd.randint(0, 90), "N",
                     0, 0, 0, 0, 0, sms, "Yes" if missed else "No"))
    df = missed_label(spark.createDataFrame(data, APPOINTMENT_RAW))
    train_df, test_df = df.filter(F.col("appointmentid") % 5 != 0), df.filter(F.col("appointmentid") % 5 == 0)
    model = train(train_df)
    scored = score(model, test_df).select("label", "missed_probability").collect()
    correct = sum((r["missed_probability"] > 0.5) == (r["label"] == 1.0) for r in scored)
    assert correct / len(scored) > 0.8


def test_stage_folder_round_trip(spark, workspace, tmp_path):
    from cairn.functions.csv_lines import good_rows, parse_lines
    from cairn.streaming.ingest import list_stage_files, stage_lines

    folder = tmp_path / "stage"
    folder.mkdir()
    # Made-up CSV drops for this test, one with CR line ends and a byte-order mark.
    (folder / "a.csv").write_text(HEADER + "\n" + line("P1", 1) + "\n" + line("P2", 2) + "\n")
    (folder / "b.csv").write_bytes(("﻿" + HEADER + "\r\n" + line("P3", 3) + "\r\n").encode("utf-8"))
    listing = {r["file_name"].rsplit("/", 1)[-1]: r["size_bytes"] for r in list_stage_files(spark, str(folder)).collect()}
    assert listing == {"a.csv": (folder / "a.csv").stat().st_size, "b.csv": (folder / "b.csv").stat().st_size}
    lines = stage_lines(spark, str(folder))
    assert lines.count() == 5
    got = sorted((r["patientid"], r["appointmentid"]) for r in good_rows(parse_lines(lines)).collect())
    assert got == [("P1", 1), ("P2", 2), ("P3", 3)]


def test_nightly_run_twice_adds_nothing(spark, workspace):
    from cairn.plans.ingest import nightly_run

    p = pipeline(spark, workspace)
    ingest = FileIngest(p.store, p.raw)
    ingest.create_history()
    p.raw.append_rows(typed_literals(spark, SAMPLE_APPOINTMENTS))
    p.full_refresh()
    p.stream.open()
    p.define_dashboard()
    lines = stage(spark, {"a.csv": [HEADER, line("P1", 1), line("P2", 2, "Yes")]})
    first = nightly_run(p, ingest, lines).count()
    assert first == 3
    assert nightly_run(p, ingest, lines).count() == 3
    assert p.stream.pending().count() == 0
