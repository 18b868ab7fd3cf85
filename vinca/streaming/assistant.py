"""The assistant over a stream of utterance turns.

Turns may arrive out of order and twice. Replies are computed as turns
arrive (each turn's reply depends only on the turn), a repeated turn is
answered once, and the session cut (nothing after a conversation's first
shutdown) is applied when the replies are read, so a shutdown that arrives
late still removes the turns after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinca.operators import assistant as asst
from vinca.streaming.common import read_batches, run_available, write_batch

REPLY_SCHEMA = ("conv_id long, turn int, ts timestamp, channel string, text string, "
                "intent string, reply string, target_url string")


def replies_stream(utterance_stream: DataFrame, root: str) -> None:
    """Route and answer every arriving turn once, until nothing is left."""
    replied = asst.render_replies(asst.route_intents(utterance_stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "replies", batch_id)

    run_available(replied, f"{root}/checkpoint", handle)


def read_session_replies(spark: SparkSession, root: str) -> DataFrame:
    """The replies so far, cut at each conversation's first shutdown."""
    replies = read_batches(spark, root, "replies", REPLY_SCHEMA).drop("batch_id")
    kept = asst.session_turns(asst.distinct_turns(replies))
    return kept.select("conv_id", "turn", "ts", "channel", "intent", "reply", "target_url")
