"""Alerts for locations that stop publishing, kept current while the feed streams in.

The stored table holds each location's runs: spans of time in which it was
never silent. A row inside a run changes nothing, and one between two runs
extends, joins or adds runs, so batches merge in any order, late rows correct
earlier alerts, and a batch that is replayed after a restart changes nothing.
The table grows with the number of silences, not with that of rows or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.store import CommittedTable

SEEN = "location_id bigint, first_ts timestamp, last_ts timestamp"


def alert_time(last_ts, days: int) -> Column:
    """When a location that published last at ``last_ts`` counts as silent."""
    return F.timestamp_add("HOUR", F.lit(24 * days), last_ts)


def merge_sightings(stored: DataFrame, feed: DataFrame, days: int = 14) -> DataFrame:
    """``stored`` runs with the signs of life of new feed rows; more than ``days`` times 24 hours without one end a run.

    Rows are reduced to one per location and day before the windows.
    """
    new = (feed.where("location_id is not null and update_ts is not null").groupBy("location_id", F.to_date("update_ts").alias("day"))
           .agg(F.min("update_ts").alias("first_ts"), F.max("update_ts").alias("last_ts")))
    spans = ["location_id", "first_ts", "last_ts"]
    w = Window.partitionBy("location_id").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_ts") > alert_time(before, days), F.lit(True))
    return (stored.select(spans).unionByName(new.select(spans)).withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("location_id", "run").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).select(spans))


def silences(seen: DataFrame, days: int = 14) -> DataFrame:
    """One row per silence of more than ``days`` times 24 hours; ``resumed_at`` is null while it lasts."""
    following = F.lead("first_ts").over(Window.partitionBy("location_id").orderBy("first_ts"))
    now = seen.agg(F.max("last_ts").alias("now"))
    return (seen.select("location_id", F.col("last_ts").alias("silent_since"), following.alias("resumed_at"))
            .withColumn("alert_at", alert_time("silent_since", days)).crossJoin(F.broadcast(now))  # a single row
            .where(F.coalesce("resumed_at", "now") > F.col("alert_at")).select("location_id", "silent_since", "alert_at", "resumed_at"))


def start_silence_stream(feed_stream: DataFrame, store: CommittedTable, alerts: str, checkpoint: str, days: int = 14,
                         once: bool = True) -> StreamingQuery:
    """Merge every micro-batch and write the alerts that stand after it to ``<alerts>/batch=N``."""
    def take(batch: DataFrame, batch_id: int) -> None:
        last = store.latest_commit()
        if last is None or last["batch_id"] < batch_id:
            empty = batch.sparkSession.createDataFrame([], SEEN)
            store.commit(merge_sightings(store.read(empty.schema), batch, days), batch_id=batch_id)
        silences(store.read(), days).write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
