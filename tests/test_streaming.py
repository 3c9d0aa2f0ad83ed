"""The streaming parse: same result as the batch parse, whatever the
arrival order, batch size or restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from cataloglab.operators.listing import sort_lines
from cataloglab.sources.tables import LISTING_LINES, listing_lines
from cataloglab.streaming.listing_stream import (parse_arrivals, read_parsed, run_listing_stream,
                                                 settle_readings, start_listing_stream)
from tests.conftest import data_root
from tests.test_fixtures import LISTING_TEXT

# Made-up listing lines in two encodings, one corrupted and one arriving a
# month after the rest of its file.
def _rows():
    t0 = dt.datetime(2026, 1, 1)
    rows, key = [], 0
    for enc in ("utf-8", "latin-1"):
        for i, text in enumerate(LISTING_TEXT, start=1):
            key += 1
            rows.append((key, f"{enc}.list", i, text.encode(enc), t0 + dt.timedelta(minutes=key)))
    rows.append((key + 1, "utf-8.list", 99, b'"Bad \xff Bytes" (2001)\t2001',
                 t0 + dt.timedelta(days=30)))
    return rows


FIELDS = ["line_key", "title", "release_year", "episode_title", "episode_number", "tail"]


def same_tables(got, want) -> bool:
    return got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_restart_gives_batch_result(spark, scratch):
    rows = _rows()
    landing = os.path.join(scratch, "landing")
    # Arrivals land as several files, newest first, to show order does not matter.
    for i, chunk in enumerate(reversed([rows[j:j + 7] for j in range(0, len(rows), 7)])):
        spark.createDataFrame(chunk, LISTING_LINES).coalesce(1).write.parquet(
            os.path.join(landing, f"arrival={i}"))
    source = os.path.join(landing, "*")
    checkpoint, out = os.path.join(scratch, "cp"), os.path.join(scratch, "out")
    query = start_listing_stream(spark, source, checkpoint, out, files_per_batch=1,
                                 available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and (query.lastProgress is None
                                      or query.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    query.stop()
    again = start_listing_stream(spark, source, checkpoint, out, files_per_batch=2)
    again.awaitTermination()
    got = read_parsed(spark, out)
    assert same_tables(got, sort_lines(spark.createDataFrame(rows, LISTING_LINES)).where("accepted").select(FIELDS))
    assert got.select("line_key").distinct().count() == got.count()
    assert got.where("line_key = {}".format(len(rows))).first().title == "Bad \ufffd Bytes"


def test_later_lines_change_how_earlier_ones_read(spark, scratch):
    # Made-up lines: the first is valid UTF-8 by chance, as the Latin-1 lines after it show.
    texts = [b'"Caf\xc3\xa9" (2001)\t2001', b'"Caf\xe9" (2002)\t2002', b'"No\xebl" (2003) {\xc9t\xe9 (#1.2)}\t2003', b"\xe9"]
    titles = []
    for n, text in enumerate(texts, 1):
        row = (n, "a.list", n, text, dt.datetime(2026, 1, n))
        spark.createDataFrame([row], LISTING_LINES).coalesce(1).write.parquet(os.path.join(scratch, "in", f"arrival={n}"))
        found = run_listing_stream(spark, os.path.join(scratch, "in", "*"), os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
        titles.append({r.line_key: r.title for r in found.collect()})
    assert titles[0] == {1: "Café"}
    assert titles[3] == {1: "CafÃ©", 2: "Café", 3: "Noël"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readings_settle_to_the_batch_parse(spark, folder):
    lines = listing_lines(spark, os.path.join(data_root(), folder))
    want = sort_lines(lines).where("accepted").select(FIELDS)
    assert same_tables(settle_readings(parse_arrivals(lines)), want)
