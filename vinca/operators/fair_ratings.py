"""Item ratings that allow for harsh and generous raters.

Every rating is read as ``mean + user offset + item offset + rest``. The offsets
minimise the squared rests plus a penalty on their own squares, which pulls users
and items with few ratings towards zero.

With the users' offsets written in terms of the items', one linear equation per item
is left. Conjugate gradients solve them. A step sends one number per item to the
ratings and one per user back; the matrix of items by items is never built. The
number of steps depends on the penalties, hardly on the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.session import write_snapshot

USER_PENALTY = 15.0
ITEM_PENALTY = 10.0
# Sum of the squared residuals, each over its item's own factor, at which offsets
# are right to about eight decimals.
ENOUGH = 1e-17


def item_offsets(ratings: DataFrame, user_penalty: float = USER_PENALTY,
                 item_penalty: float = ITEM_PENALTY) -> DataFrame:
    """``(item_url, n_ratings, mean_rating, mean, offset)`` for each rated item.

    ``ratings`` has ``(user_id, item_url, value)``, one row per user and item, and is
    read in every step, so it should be a written table. ``mean`` is that of all
    ratings. No ratings give no rows.
    """
    mean = ratings.agg(F.avg("value")).first()[0]

    def through_users(per_rating: DataFrame) -> DataFrame:
        """Sum ``x`` per user, shrink it, and sum that per item as ``back``."""
        users = per_rating.groupBy("user_id").agg((F.sum("x") / (F.count("*") + user_penalty)).alias("m"))
        return ratings.join(users, "user_id").groupBy("item_url").agg(F.sum("m").alias("back"))

    centred = F.col("value") - F.lit(mean)
    items = ratings.groupBy("item_url").agg(F.count("*").alias("n_ratings"), F.avg("value").alias("mean_rating"),
                                            F.sum(centred).alias("own"))
    weight = F.col("n_ratings") + item_penalty
    state = (items.join(through_users(ratings.withColumn("x", centred)), "item_url")
             .withColumn("rest", F.col("own") - F.col("back"))
             .select("item_url", "n_ratings", "mean_rating", F.lit(0.0).alias("offset"), "rest",
                     (F.col("rest") / weight).alias("way")))
    state = write_snapshot(state, "item_offsets")
    left = state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0] or 0.0
    while left > ENOUGH:
        ahead = through_users(ratings.join(state.select("item_url", F.col("way").alias("x")), "item_url"))
        moved = write_snapshot(state.join(ahead, "item_url")
                               .withColumn("change", weight * F.col("way") - F.col("back")).drop("back"),
                               "item_offsets")
        # Measured anew in each step: carried along, its rounding errors would add up.
        before, slope, crossed, squared = moved.agg(
            F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("way") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight)).first()
        step = before / slope
        left = max(before - 2 * step * crossed + step * step * squared, 0.0)
        rest = F.col("rest") - step * F.col("change")
        state = moved.select("item_url", "n_ratings", "mean_rating",
                             (F.col("offset") + step * F.col("way")).alias("offset"), rest.alias("rest"),
                             (rest / weight + left / before * F.col("way")).alias("way"))
    return state.select("item_url", "n_ratings", "mean_rating", F.lit(mean).cast("double").alias("mean"), "offset")
