"""The streaming jobs end where the batch jobs are, whatever the micro-batch split,
and a stop and restart from the checkpoint neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staykit.operators import audit
from staykit.sources.tables import read_table
from staykit.streaming import batches, dedupe, history, transitions
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def small() -> str:
    return f"{data_dir()}/sf0.001"


class Landing:
    """A landing folder that receives the feed, in its stored arrival order, as ``parts`` files."""

    def __init__(self, feed_file: str, parts: int):
        self.table = pq.read_table(feed_file)
        self.folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
        self.parts = parts
        self.step = -(-self.table.num_rows // parts)
        self.written = 0

    def deliver(self, upto: int | None = None) -> None:
        upto = self.parts if upto is None else upto
        for i in range(self.written, upto):
            path = f"{self.folder}/part-{i:03d}.parquet"
            pq.write_table(self.table.slice(i * self.step, self.step), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
        self.written = max(self.written, upto)


def land(feed_file: str, parts: int) -> str:
    landing = Landing(feed_file, parts)
    landing.deliver()
    return landing.folder


@pytest.mark.parametrize("parts", [1, 5])
def test_history_stream_equals_batch_history(spark, small, parts):
    folder = land(f"{small}/booking_changes.parquet", parts)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = history.status_history_stream(spark, folder, work, max_files_per_trigger=1)
    batch = audit.status_history_from_changes(read_table(spark, small, "booking_changes"))
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))


def test_history_stream_survives_restart(spark, small):
    landing = Landing(f"{small}/booking_changes.parquet", 6)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing.deliver(3)
    history.status_history_stream(spark, landing.folder, work, max_files_per_trigger=2)
    landing.deliver()
    streamed = history.status_history_stream(spark, landing.folder, work, max_files_per_trigger=2)
    batch = audit.status_history_from_changes(read_table(spark, small, "booking_changes"))
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))
    log = batches.BatchTable(spark, f"{work}/history_log", history.LOG_SCHEMA).read()
    assert log.groupBy("booking_id", "change_id", "batch_id", "op").count().filter("count > 1").count() == 0


def test_dedupe_stream_keeps_earliest_copy_once(spark, small):
    landing = Landing(f"{small}/booking_changes.parquet", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing.deliver(2)
    dedupe.dedupe_change_feed_stream(spark, landing.folder, work, max_files_per_trigger=1)
    landing.deliver()
    out = dedupe.dedupe_change_feed_stream(spark, landing.folder, work, max_files_per_trigger=1)
    feed = read_table(spark, small, "booking_changes")
    assert out.count() == feed.select("change_id").distinct().count()
    assert rows_of_spark(out) == rows_of_spark(audit.distinct_changes(feed).select(*out.columns))


def test_a_repeated_batch_is_counted_once(spark):
    table = batches.BatchTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "id long")
    for batch_id, rows in ((0, 3), (1, 2), (1, 2)):
        table.add(spark.range(rows), batch_id)
    assert rows_of_spark(table.read().select("id", "batch_id")) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    assert table.read(before=1).count() == 3


def test_transition_counts_equal_batch_counts(spark, small):
    folder = land(f"{small}/booking_changes.parquet", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = transitions.stream_status_transition_counts(spark, folder, work, max_files_per_trigger=1)
    feed = read_table(spark, small, "booking_changes")
    hist = audit.status_history_from_changes(feed).join(
        audit.distinct_changes(feed).select("change_id", "property_id"), "change_id")
    from staykit.functions.time import local_date
    expected = (hist.groupBy("property_id", local_date(F.col("changed_at")).alias("change_date"), "new_status")
                .agg(F.count(F.lit(1)).alias("transitions")))
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)
