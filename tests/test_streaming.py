"""The feed stream survives stops and replays and ends equal to the batch view."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from edupanel.sources import feed
from edupanel.streaming import feed_stream

LINE_SCHEMA = ("file_id bigint, file_name string, landed_at timestamp_ntz, dataflow string, freq string, unit string, "
               "isced11 string, iscedf13 string, sex string, geo string, time_period string, obs_value string, "
               "obs_flag string")


def _lines(fid, name, day, cells):
    return [(fid, name, datetime(2024, 5, day), "FEED", "A", "NR", lvl, code, "T", geo, year, value, None)
            for lvl, code, geo, year, value in cells]


def _land(spark, landing, batches):
    for i, rows in batches:
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/landing_{i:03d}")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*feed.OBSERVATION_COLUMNS).collect())


def test_restarts_and_replays_give_the_batch_result(spark):
    work = tempfile.mkdtemp(prefix="edupanel-stream-")
    landing = os.path.join(work, "landing")
    q1_old = "grad_field__1111111111__20240101T1000.csv"
    q1_new = "grad_field__1111111111__20240201T1000.csv"
    q1_older = "grad_field__1111111111__20231201T1000.csv"
    q2 = "grad_field__2222222222__20240115T0900.csv"
    first = [
        (0, _lines(1, q1_old, 1, [("ED6", "F011", "AA", "2020", "5"), ("ED6", "F012", "AA", "2020", "7")])),
        (1, _lines(2, q2, 2, [("ED7", "F021", "BB", "2021", ":"), ("ED7", "F021", "BB", "2021", ":")])),
    ]
    later = [
        # A newer snapshot of the first query drops one cell and revises another.
        (2, _lines(3, q1_new, 3, [("ED6", "F011", "AA", "2020", "6")])),
        # The same file landing again under a new id adds nothing.
        (3, _lines(4, q1_new, 4, [("ED6", "F011", "AA", "2020", "6")])),
        # An older snapshot landing late changes nothing.
        (4, _lines(5, q1_older, 5, [("ED6", "F013", "AA", "2019", "9")])),
    ]
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    files = f"{landing}/*/*.parquet"

    _land(spark, landing, first)
    feed_stream.start(spark, files, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(spark, landing, later)
    feed_stream.start(spark, files, table, ckpt, max_files_per_trigger=1).awaitTermination()

    all_lines = spark.read.parquet(f"{landing}/*")
    expected = _rows(feed.observations(all_lines))
    assert _rows(feed_stream.current_observations(spark, table)) == expected
    assert len(expected) == 2

    # A stop after the sink wrote but before the batch was committed: Spark replays it.
    commits = os.path.join(ckpt, "stream", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    feed_stream.start(spark, files, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _rows(feed_stream.current_observations(spark, table)) == expected
