"""Export-file records parse exactly like Python's csv module; bad field counts are set aside."""

from __future__ import annotations

import csv
import io

from orderlake.sources.feed_files import ingest_csv, ingest_feed_records
from orderlake.sources.schema import RAW_COLUMNS
from orderlake.sources.tables import read_table
from orderlake.sources.warehouse import Warehouse


def expected_rows(records):
    good, bad = [], []
    for r in records:
        if r.record_no == 0:
            continue
        text = bytes(r.payload).decode("latin-1")
        fields = next(csv.reader(io.StringIO(text, newline="")))
        # csv gives '' for both empty forms; an unquoted empty field is NULL.
        raw_fields, pos, out = text, 0, []
        for f in fields:
            quoted = raw_fields.startswith('"', pos)
            out.append(f if (f or quoted) else None)
            pos = _next_field(raw_fields, pos)
        if len(out) == len(RAW_COLUMNS):
            good.append((*out, r.file_name, r.record_no))
        else:
            bad.append((r.file_name, r.record_no))
    return good, bad


def _next_field(text, pos):
    if text.startswith('"', pos):
        i = pos + 1
        while True:
            j = text.index('"', i)
            if text.startswith('""', j):
                i = j + 2
                continue
            return j + 2
    j = text.find(",", pos)
    return len(text) + 1 if j < 0 else j + 1


def test_records_round_trip(spark, sf001):
    records = read_table(spark, sf001, "feed_records")
    load = ingest_feed_records(records)
    good, bad = expected_rows(records.collect())
    assert sorted(map(tuple, load.bronze.collect()), key=repr) == sorted(good, key=repr)
    assert sorted((r.file_name, r.record_no) for r in load.quarantine.collect()) == sorted(bad)
    assert bad, "the feed carries records with a wrong field count"


def test_quoting_rules(spark):
    # Made-up records: a Latin-1 byte, a doubled quote, a quoted line break, a quoted empty field.
    fields = ['caf\xe9', '"say ""hi"""', '"two\nlines"', '""', ''] + ["x"] * (len(RAW_COLUMNS) - 5)
    payload = ",".join(fields).encode("latin-1")
    short = ",".join(["y"] * (len(RAW_COLUMNS) - 1)).encode("latin-1")
    header = ",".join(RAW_COLUMNS).encode("latin-1")
    df = spark.createDataFrame(
        [("f.csv", 0, bytearray(header)), ("f.csv", 1, bytearray(payload)), ("f.csv", 2, bytearray(short))],
        "file_name string, record_no bigint, payload binary",
    )
    load = ingest_feed_records(df)
    (row,) = load.bronze.collect()
    assert row[0] == "café" and row[1] == 'say "hi"' and row[2] == "two\nlines" and row[3] == "" and row[4] is None
    assert [(r.record_no, r.field_count) for r in load.quarantine.collect()] == [(2, len(RAW_COLUMNS) - 1)]


def test_csv_files_read_like_records(spark, sf001):
    import os
    import tempfile

    records = read_table(spark, sf001, "feed_records").orderBy("file_name", "record_no").collect()
    folder = tempfile.mkdtemp(prefix="orderlake-csv-", dir="/tmp")
    by_file: dict[str, list[bytes]] = {}
    for r in records:
        by_file.setdefault(r.file_name, []).append(bytes(r.payload))
    for name, payloads in by_file.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"\n".join(payloads) + b"\n")
    good, bad = expected_rows(records)
    load = ingest_csv(spark, folder, Warehouse(spark, tempfile.mkdtemp(prefix="orderlake-csv-out-", dir="/tmp")))
    got = sorted((tuple(r) for r in load.bronze.collect()), key=repr)
    assert got == sorted((g[:-1] for g in good), key=repr)
    assert load.bronze.count() == len(good)
    assert sorted(r.file_name for r in load.quarantine.collect()) == sorted(name for name, _ in bad)
    assert {r.field_count for r in load.quarantine.collect()} == {len(RAW_COLUMNS) - 1, len(RAW_COLUMNS) + 1}
