"""Streaming jobs survive restarts and half-written batches."""

from __future__ import annotations

import datetime as dt
import os

from linkrank.streaming import adjacency, batches

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_committed_batch_is_not_written_twice(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "x long")
    assert batches.write_batch(df, table, 7)
    assert not batches.write_batch(df, table, 7)
    assert batches.read_batches(spark, table, "x long").count() == 1


def test_lines_of_conflicting_ids_are_stored_in_the_quarantine(spark, tmp_path):
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    # made-up lines: the second batch disagrees with a record of the first, the third repeats that
    for lines in ([("a", 1, "1,0.5,2"), ("a", 2, "2,0.5,1"), ("a", 3, "x")], [("b", 1, "1,0.5,3")], [("c", 1, "1,0.5,3")]):
        spark.createDataFrame(lines, adjacency.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        adjacency.run_adjacency_ingest(adjacency.read_line_stream(spark, feed), table, checkpoint)
    conflicts = batches.read_batches(spark, f"{table}/conflicts", adjacency.REJECTED_SCHEMA)
    assert sorted((r.file, r.line_no, r.batch_id) for r in conflicts.collect()) == [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)]
    found = sorted((r.file, r.line_no, r.error) for r in adjacency.quarantine(spark, table).collect())
    assert [row[:2] for row in found] == [("a", 1), ("a", 3), ("b", 1), ("c", 1)]
    assert found[0][2] == "duplicate id" and found[1][2] != "duplicate id"
    assert [row.id for row in adjacency.ingested_records(spark, table).collect()] == [2]
