"""Current ratings and event ingest as streams.

Current ratings are a stateful aggregation per (user, item) with no
watermark: a rating can be replaced at any later time, so no key's state may
expire. The winner is chosen by event time and sequence, never by arrival, so
late and replayed rows give the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.operators import ratings as rt
from vinca.streaming.common import HOT_KEY_SALTS, read_batches, run_available, write_batch

RATING_SCHEMA = "user_id long, item_url string, value double, ts timestamp, seq long"
EVENT_SCHEMA = ("seq long, ts timestamp, status string, user_id long, item_url string, "
                "interaction_type string, value double")


def current_ratings_stream(log_stream: DataFrame, root: str) -> None:
    """Run the current-ratings aggregation over everything available."""
    valid = log_stream.where(
        (F.col("interaction_type") == "rating") & F.col("user_id").isNotNull()
        & F.col("item_url").isNotNull() & rt.valid_rating(F.col("value")))
    state = (valid.groupBy("user_id", "item_url")
             .agg(F.max_by(F.struct("value", "ts", "seq"), F.struct("ts", "seq")).alias("_r"))
             .select("user_id", "item_url", "_r.value", "_r.ts", "_r.seq"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "updates", batch_id)

    run_available(state, f"{root}/checkpoint", handle, output_mode="update")


def read_current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The current ratings: per key, the largest (ts, seq) ever emitted."""
    updates = read_batches(spark, root, "updates", RATING_SCHEMA).drop("batch_id")
    return rt.latest_per_pair(updates)


def ingest_events_stream(events_stream: DataFrame, accounts: DataFrame, name_index: DataFrame,
                         root: str) -> None:
    """Validate, resolve and commit incoming events.

    Each seq is committed once (stream deduplication keeps every seq seen,
    with no watermark, since late events are never dropped). Accepted events
    are appended to the interaction log, rejected ones to the quarantine,
    each batch into its own folder.
    """
    classified = rt.classify_events(events_stream, accounts, name_index, HOT_KEY_SALTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, root, "events", batch_id)
        write_batch(batch.where(F.col("status") == rt.OK)
                    .select("seq", "ts", "user_id", "item_url", "interaction_type", "value"),
                    root, "interaction_log", batch_id)
        write_batch(batch.where(F.col("status") != rt.OK), root, "quarantine", batch_id)
        batch.unpersist()

    run_available(classified, f"{root}/checkpoint", handle)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Every event ingested so far with its status, one row per seq."""
    return read_batches(spark, root, "events", EVENT_SCHEMA).drop("batch_id")
