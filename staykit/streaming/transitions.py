"""Status transition counts per hotel and local day, kept current from the change feed stream.

Each history event of a micro-batch adds or takes away one transition at its
(hotel, local day, new status).  A batch writes only the counts it changes, as
differences; their sums are the current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.time import local_date
from staykit.schema import DEFAULT_ZONE
from staykit.sources.tables import read_stream
from staykit.streaming.batches import BatchTable, run_batches
from staykit.streaming.history import history_events

KEYS = ["property_id", "change_date", "new_status"]
COUNTS_SCHEMA = "property_id long, change_date date, new_status string, transitions long"


def count_differences(events: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """What a batch of history events adds to the counts; keys that it leaves as they were have no row."""
    return (events.groupBy("property_id", local_date(F.col("changed_at"), tz).alias("change_date"), "new_status")
            .agg(F.sum(F.when(F.col("op") == "upsert", 1).otherwise(-1)).alias("transitions"))
            .where("transitions <> 0"))


def stream_status_transition_counts(spark: SparkSession, feed_path: str, work_root: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the count stream over a feed folder or glob; return the counts that are not zero."""
    table = BatchTable(spark, f"{work_root}/counts", COUNTS_SCHEMA)
    changes = read_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(history_events(changes), lambda events, batch_id: table.add(count_differences(events), batch_id),
                f"{work_root}/_checkpoints/counts")
    return table.read().groupBy(*KEYS).agg(F.sum("transitions").alias("transitions")).where("transitions <> 0")
