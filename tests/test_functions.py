"""Column rules of the appointment transform and the CSV line parser."""

from __future__ import annotations

import csv
import datetime as dt
import io


from cairn.functions.appointments import transform_appointments
from cairn.functions.csv_lines import RAW_COLUMNS, parse_lines
from cairn.schemas import APPOINTMENT_RAW


def raw_row(**kw):
    """A made-up raw appointment row for these tests."""
    base = dict(
        patientid="P1", appointmentid=1, gender="F",
        scheduledday=dt.datetime(2024, 5, 1, 10, 0), appointmentday=dt.datetime(2024, 5, 5),
        age=25, neighbourhood="CENTRAL", scholarship=1, hipertension=0, diabetes=0,
        alcoholism=0, handcap=0, sms_received=1, no_show="YES",
    )
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def test_transformed_rows(spark):
    raw = spark.createDataFrame(
        [
            raw_row(patientid="m-1", appointmentid=71, age=68, hipertension=1, handcap=3, sms_received=0, no_show="No",
                    scheduledday=dt.datetime(2025, 1, 30, 18, 5), appointmentday=dt.datetime(2025, 2, 2)),
            raw_row(patientid="m-2", appointmentid=72, age=25, no_show="YES", neighbourhood=None),
        ],
        APPOINTMENT_RAW,
    )
    out = {r["appointment_id"]: r for r in transform_appointments(raw).collect()}
    r = out[71]
    assert (r["appointment_date"], r["waiting_days"]) == (dt.date(2025, 2, 2), 3)
    assert (r["hypertension"], r["handicap"], r["sms_received"]) == ("Yes", "Yes", "No")
    # 'YES' is not 'Yes': the attendance rule is case-sensitive.
    assert out[72]["attendance_status"] == "Visited" and out[72]["age_group"] == "Youth"
    assert out[72]["neighborhood"] is None


def test_boundaries(spark):
    cases = [
        (-1, "Children"), (0, "Children"), (17, "Children"), (18, "Youth"), (30, "Youth"),
        (31, "Adults"), (59, "Adults"), (60, "Senior Citizens"), (None, "Senior Citizens"),
    ]
    raw = spark.createDataFrame([raw_row(appointmentid=i, age=a) for i, (a, _) in enumerate(cases)], APPOINTMENT_RAW)
    got = {r["appointment_id"]: r["age_group"] for r in transform_appointments(raw).collect()}
    assert [got[i] for i in range(len(cases))] == [g for _, g in cases]

    flags = [(1, "Yes"), (0, "No"), (2, "No"), (None, "No")]
    raw = spark.createDataFrame([raw_row(appointmentid=i, diabetes=f) for i, (f, _) in enumerate(flags)], APPOINTMENT_RAW)
    got = {r["appointment_id"]: r["diabetes"] for r in transform_appointments(raw).collect()}
    assert [got[i] for i in range(len(flags))] == [g for _, g in flags]

    hc = [(1, "Yes"), (2, "Yes"), (4, "Yes"), (0, "No"), (None, "No")]
    raw = spark.createDataFrame([raw_row(appointmentid=i, handcap=f) for i, (f, _) in enumerate(hc)], APPOINTMENT_RAW)
    got = {r["appointment_id"]: r["handicap"] for r in transform_appointments(raw).collect()}
    assert [got[i] for i in range(len(hc))] == [g for _, g in hc]

    ns = [("Yes", "Missed"), ("No", "Visited"), ("YES", "Visited"), (None, "Visited"), (" Yes", "Visited")]
    raw = spark.createDataFrame([raw_row(appointmentid=i, no_show=f) for i, (f, _) in enumerate(ns)], APPOINTMENT_RAW)
    got = {r["appointment_id"]: r["attendance_status"] for r in transform_appointments(raw).collect()}
    assert [got[i] for i in range(len(ns))] == [g for _, g in ns]


def test_waiting_days(spark):
    cases = [
        (dt.datetime(2024, 5, 1, 23, 59), dt.datetime(2024, 5, 2), 1),
        (dt.datetime(2024, 5, 1, 10, 0), dt.datetime(2024, 5, 1), 0),
        (dt.datetime(2024, 5, 2, 10, 0), dt.datetime(2024, 5, 1), -1),
        (None, dt.datetime(2024, 5, 1), None),
        (dt.datetime(2024, 5, 1), None, None),
    ]
    raw = spark.createDataFrame(
        [raw_row(appointmentid=i, scheduledday=s, appointmentday=a) for i, (s, a, _) in enumerate(cases)],
        APPOINTMENT_RAW,
    )
    got = {r["appointment_id"]: r["waiting_days"] for r in transform_appointments(raw).collect()}
    assert [got[i] for i in range(len(cases))] == [w for _, _, w in cases]


def _lines(spark, file_lines):
    rows = [(f, i + 1, line) for f, ls in file_lines.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


GOOD = "P1,7,F,2024-05-01 10:00:00,2024-05-05,25,CENTRAL,1,0,0,0,0,1,No"


def test_csv_cases(spark):
    # Made-up staged lines for this test; several are deliberately malformed.
    long_id = "X" * 51
    lines = _lines(spark, {
        "a.csv": [
            "﻿patient,appt,g,s,a,age,n,1,2,3,4,5,6,7\r",     # header (with byte-order mark)
            GOOD + "\r",                                           # CR line end
            'P2,8,F,2024-05-01T10:00:00Z,2024-05-05,25,"VILA, X",1,0,0,0,0,1,No',  # quoted comma
            "P3,9,,2024-05-01,2024-05-05,,N,1,0,0,0,0,1,",         # empty fields are NULL
            "P4,2.5,F,2024-05-01,2024-05-05,25,N,1,0,0,0,0,1,No",  # 2.5 rounds to 3
            'P5,10,F,2024-05-01,2024-05-05,25,"say ""hi""",1,0,0,0,0,1,No',  # doubled quote
            "\r",                                                  # empty after CR: ignored
            "P6,11,F,2024-05-01,2024-05-05,forty,N,1,0,0,0,0,1,No",  # bad_number
            "P7,12,F,2024-05-01",                                  # field_count
            long_id + ",13,F,2024-05-01,2024-05-05,25,N,1,0,0,0,0,1,No",  # too_long
            "P8,14,F,2024-13-01,2024-05-05,25,N,1,0,0,0,0,1,No",   # bad_timestamp
            "P9,15,F,01/05/2024,2024-05-05,25,N,1,0,0,0,0,1,No",   # bad_timestamp
            GOOD + ",extra",                                       # field_count
        ],
    })
    parsed = {r["line_no"]: r for r in parse_lines(lines).collect()}
    assert 1 not in parsed and 7 not in parsed
    assert parsed[2]["reason"] is None and parsed[2]["no_show"] == "No"
    assert parsed[3]["neighbourhood"] == "VILA, X"
    assert parsed[3]["scheduledday"] == dt.datetime(2024, 5, 1, 10, 0)
    assert parsed[4]["gender"] is None and parsed[4]["age"] is None and parsed[4]["no_show"] is None
    assert parsed[4]["scheduledday"] == dt.datetime(2024, 5, 1)
    assert parsed[5]["appointmentid"] == 3
    assert parsed[6]["neighbourhood"] == 'say "hi"'
    reasons = {n: r["reason"] for n, r in parsed.items()}
    assert reasons[8] == "bad_number"
    assert reasons[9] == "field_count"
    assert reasons[10] == "too_long"
    assert reasons[11] == "bad_timestamp"
    assert reasons[12] == "bad_timestamp"
    assert reasons[13] == "field_count"


def test_csv_against_python_reader(spark, data_dir):
    """Field splitting agrees with Python's csv module on the odd stage lines."""
    lines = spark.read.parquet(f"{data_dir}/odd/appointment_csv.parquet")
    parsed = {(r["file_name"], r["line_no"]): r for r in parse_lines(lines).collect()}
    checked = 0
    for r in lines.collect():
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or body == "":
            assert (r["file_name"], r["line_no"]) not in parsed
            continue
        fields = next(csv.reader(io.StringIO(body)))
        got = parsed[(r["file_name"], r["line_no"])]
        if len(fields) != 14:
            assert got["reason"] == "field_count"
            continue
        if got["reason"] is None:
            assert got["patientid"] == (fields[0] or None)
            assert got["neighbourhood"] == (fields[6] or None)
            assert got["no_show"] == (fields[13] or None)
            checked += 1
    assert checked > 0


def test_quotes_inside_a_field(spark):
    fields = ['VILA "X"', 'x "y, z"', '"A" B', '"a ""b"" c"']
    lines = [f"P{i},{i},F,2024-05-01,2024-05-05,25,{f},1,0,0,0,0,1,No" for i, f in enumerate(fields)]
    lines.append('P9,9,F,2024-05-01,2024-05-05,25,"open,1,0,0,0,0,1,No')
    df = spark.createDataFrame([("f.csv", i + 2, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: (r["reason"], r["neighbourhood"]) for r in parse_lines(df).collect()}
    assert got == {2: (None, 'VILA "X"'), 3: (None, 'x "y, z"'), 4: (None, '"A" B'), 5: (None, 'a "b" c'),
                   6: ("field_count", None)}
