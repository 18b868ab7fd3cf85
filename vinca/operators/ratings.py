"""Ratings, views, accounts and their validation.

The interaction log is append-only; the current rating of a (user, item) pair
is derived from it by taking the latest valid rating, so late and replayed rows
never need an in-place update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinca.functions.numbers import all_decimal_digits, ascii_digits, with_decimal_literal
from vinca.functions.ranking import global_position, position_within

OK = "ok"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"
NOT_DIGITS = "not_digits"
UNKNOWN_USER = "unknown_user"
UNKNOWN_ITEM = "unknown_item"
BAD_VALUE = "bad_value"
TAKEN = "taken"
DUPLICATE = "duplicate"

# Rows of the log that a task sorts to find copies.
ROWS_PER_TASK = 200_000


def valid_rating(value: Column, low: float = 1.0, high: float = 5.0) -> Column:
    """True for a non-NULL, non-NaN value within ``[low, high]``."""
    return value.isNotNull() & ~F.isnan(value) & value.between(low, high)


def with_rating_status(df: DataFrame, raw: str = "raw_value", mode: str = "range",
                       status: str = "status", value: str = "value") -> DataFrame:
    """Add ``status`` and ``value`` columns for the typed rating in ``raw``.

    ``range``: parse a decimal literal (NULL reads as 0); NaN or unparsable is
    ``not_a_number``; outside 1..5 is ``out_of_range``; ``value`` is set only
    when ``ok``. ``digits``: any non-empty run of decimal digits is ``ok`` with
    no range check, and ``value`` is the number they spell.
    """
    if mode == "digits":
        ok = F.col(raw).isNotNull() & all_decimal_digits(F.col(raw))
        number = ascii_digits(F.col(raw)).try_cast("double")
        return df.withColumns({status: F.when(ok, F.lit(OK)).otherwise(F.lit(NOT_DIGITS)),
                               value: F.when(ok, number)})
    if mode != "range":
        raise ValueError(f"unknown rating check mode: {mode}")
    parsed = f"_{value}_parsed"
    staged = with_decimal_literal(df, raw, parsed)
    p = F.when(F.col(raw).isNull(), F.lit(0.0)).otherwise(F.col(parsed))
    decided = (F.when(p.isNull() | F.isnan(p), F.lit(NOT_A_NUMBER))
               .when(~p.between(1.0, 5.0), F.lit(OUT_OF_RANGE))
               .otherwise(F.lit(OK)))
    staged = staged.withColumn(status, decided)
    return (staged.withColumn(value, F.when(F.col(status) == OK, F.col(parsed)))
            .drop(parsed))


def validate_ratings(events: DataFrame, mode: str = "range") -> DataFrame:
    """``(seq, raw_value, status, value)`` for the rating events, one per seq."""
    ratings = (events.where(F.col("interaction_type") == "rating").dropDuplicates(["seq"])
               .select("seq", "raw_value"))
    return with_rating_status(ratings, "raw_value", mode)


def current_ratings(log: DataFrame) -> DataFrame:
    """``(user_id, item_url, value, ts, seq)``: per pair, the valid rating with
    the largest ``(ts, seq)``. Invalid rows never replace valid ones.

    ``max_by`` is combined map-side, so re-ratings of a pair collapse before
    the shuffle; identical replayed rows give the same winner.
    """
    rows = log.where((F.col("interaction_type") == "rating") & F.col("user_id").isNotNull()
                     & F.col("item_url").isNotNull() & valid_rating(F.col("value")))
    return latest_per_pair(rows.select("user_id", "item_url", "value", "ts", "seq"))


def latest_per_pair(rows: DataFrame, order: list[str] = ("ts", "seq"),
                    keys: list[str] = ("user_id", "item_url")) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple."""
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*keys, *[F.col("_r." + c).alias(c) for c in others]))


def user_ratings(current: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_url, value, ts, seq)``: current ratings, for the
    ``users`` given (a table with ``user_id``) or for everyone."""
    if users is None:
        return current
    return current.join(users.select("user_id"), "user_id", "left_semi")


def known_ratings(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current ratings of items in the catalog."""
    return current.join(catalog.select(F.col("url").alias("item_url")), "item_url", "left_semi")


def known_rating_counts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, n_ratings, n_known)`` per user with a current rating."""
    urls = catalog.select(F.col("url").alias("item_url"), F.lit(True).alias("_known"))
    return (current.join(urls, "item_url", "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count("_known").alias("n_known")))


def cold_start_users(accounts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(user_id, reason, n_ratings)`` for accounts without a known rating:
    ``no_ratings`` or ``no_known_item``."""
    joined = accounts.select("user_id").join(counts, "user_id", "left")
    return (joined.where(F.coalesce(F.col("n_known"), F.lit(0)) == 0)
            .select("user_id",
                    F.when(F.coalesce(F.col("n_ratings"), F.lit(0)) == 0, F.lit("no_ratings"))
                    .otherwise(F.lit("no_known_item")).alias("reason"),
                    F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings")))


def _look_up(rows: DataFrame, table: DataFrame, salts: int) -> DataFrame:
    """``rows`` with the columns of ``table`` of equal ``_key``. With ``salts``
    above 1, rows of one key are spread over that many tasks by their ``seq``
    and the table is repeated for each, for plans that adaptive execution does
    not split."""
    if salts == 1:
        return rows.join(table, "_key", "left").drop("_key")
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # A hashed table lets the rows pass; a merge join would sort all of them in memory.
    return (rows.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(salts)).cast("int"))
            .join(copies.hint("shuffle_hash"), ["_key", "_salt"], "left").drop("_key", "_salt"))


def resolve_users(names: DataFrame, accounts: DataFrame, name_col: str = "username",
                  salts: int = 1) -> DataFrame:
    """Add ``user_id`` for an exactly equal account username (NULL if none)."""
    acc = accounts.select(F.col("username").alias("_key"), "user_id")
    return _look_up(names.withColumn("_key", F.col(name_col)), acc, salts)


def resolve_items(names: DataFrame, name_index: DataFrame, name_col: str = "item_name",
                  salts: int = 1) -> DataFrame:
    """Add ``url`` and ``row_pos`` of the first catalog item whose lower-cased
    title equals the lower-cased ``name_col``; NULL when nothing matches."""
    idx = name_index.select(F.col("name_key").alias("_key"), "url", "row_pos")
    return _look_up(names.withColumn("_key", F.lower(F.col(name_col))), idx, salts)


def rating_history(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each user's current ratings of catalog items with title and icon,
    newest first: ``pos`` orders by ``ts`` then ``seq``, both descending.

    Positions come from a global range-partitioned numbering, so a user with
    a large share of all ratings does not land in one task.
    """
    items = catalog.select(F.col("url").alias("item_url"), "name", "icon_url")
    kept = current.join(items, "item_url")
    ranked = position_within(kept, "user_id", [F.col("ts").desc(), F.col("seq").desc()], "pos")
    return ranked.select("user_id", "pos", "item_url", "value", "ts", "name", "icon_url")


def classify_events(events: DataFrame, accounts: DataFrame, name_index: DataFrame,
                    salts: int = 1) -> DataFrame:
    """``(seq, ts, status, user_id, item_url, interaction_type, value)`` for
    every distinct event: unknown user first, then the rating value, then the
    title. Rejected events keep their status and NULL ids. ``salts`` spreads the
    events of one user or title over that many tasks."""
    events = events.dropDuplicates(["seq"])
    resolved = resolve_items(resolve_users(events, accounts, salts=salts), name_index, salts=salts)
    checked = with_rating_status(resolved, "raw_value", "range", "_value_status", "_value")
    is_rating = F.col("interaction_type") == "rating"
    status = (F.when(F.col("user_id").isNull(), F.lit(UNKNOWN_USER))
              .when(is_rating & (F.col("_value_status") != OK), F.col("_value_status"))
              .when(F.col("url").isNull(), F.lit(UNKNOWN_ITEM))
              .otherwise(F.lit(OK)))
    checked = checked.withColumn("status", status)
    ok = F.col("status") == OK
    return checked.select(
        "seq", "ts", "status",
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, F.col("url")).alias("item_url"),
        "interaction_type",
        F.when(ok & is_rating, F.col("_value")).alias("value"))


def accepted_views(classified: DataFrame) -> DataFrame:
    """Accepted view events in the interaction log's schema."""
    return (classified.where((F.col("status") == OK) & (F.col("interaction_type") == "view"))
            .select("seq", "ts", "user_id", "item_url",
                    F.lit("view").alias("interaction_type"),
                    F.lit(None).cast("double").alias("value")))


def check_interactions(log: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` of the stored log, with a ``status``: the user
    must have an account, a rating's value must lie between 1 and 5, and the item
    must be in the catalog. The first rule that a row breaks is named.

    Copies are sorted out in tasks of about ``ROWS_PER_TASK`` rows, and the joins hash
    accounts and titles, not the log, so a longer log makes more tasks, not larger ones.
    """
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), log.count() // ROWS_PER_TASK)
    users = accounts.select("user_id", F.lit(True).alias("_account")).distinct()
    items = catalog.select(F.col("url").alias("item_url"), F.lit(True).alias("_item"))
    status = (F.when(F.col("_account").isNull(), F.lit(UNKNOWN_USER))
              .when((F.col("interaction_type") == "rating") & ~valid_rating(F.col("value")), F.lit(BAD_VALUE))
              .when(F.col("_item").isNull(), F.lit(UNKNOWN_ITEM))
              .otherwise(F.lit(OK)))
    return (log.repartition(tasks, "seq").dropDuplicates(["seq"])
            .join(users.hint("shuffle_hash"), "user_id", "left").join(items.hint("shuffle_hash"), "item_url", "left")
            .select("seq", "ts", "user_id", "item_url", "interaction_type", "value", status.alias("status")))


def title_activity(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(url, name, n_views, n_viewers, n_ratings, mean_rating)`` per catalog item.

    Views are counted per title and user first, so a title with a large share of
    all views is spread over many tasks, and its distinct viewers need no set.
    """
    views = log.where((F.col("interaction_type") == "view") & F.col("item_url").isNotNull())
    per_viewer = (views.select("seq", "item_url", "user_id").dropDuplicates(["seq"])
                  .groupBy("item_url", "user_id").agg(F.count(F.lit(1)).alias("n")))
    viewed = per_viewer.groupBy("item_url").agg(F.sum("n").alias("n_views"), F.count("user_id").alias("n_viewers"))
    rated = current_ratings(log).groupBy("item_url").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                         F.avg("value").alias("mean_rating"))
    joined = (catalog.select("url", "name", F.col("url").alias("item_url"))
              .join(viewed, "item_url", "left").join(rated, "item_url", "left"))
    none = F.lit(0).cast("long")
    return joined.select("url", "name", *[F.coalesce(c, none).alias(c) for c in ("n_views", "n_viewers", "n_ratings")],
                         "mean_rating")


def upsert_ratings(logged: DataFrame, incoming_ok: DataFrame) -> DataFrame:
    """Current ratings after applying accepted incoming ratings.

    Candidates are all valid logged ratings and the accepted incoming ones; per
    pair the largest ``ts`` wins, an incoming event beats a logged one at equal
    ``ts``, then the larger ``seq``. ``from_incoming`` marks incoming winners.
    """
    logged_rows = (logged.where((F.col("interaction_type") == "rating") & F.col("user_id").isNotNull()
                                & F.col("item_url").isNotNull() & valid_rating(F.col("value")))
                   .select("user_id", "item_url", "value", "ts", "seq",
                           F.lit(False).alias("from_incoming")))
    new_rows = (incoming_ok.where(F.col("interaction_type") == "rating")
                .select("user_id", "item_url", "value", "ts", "seq",
                        F.lit(True).alias("from_incoming")))
    return latest_per_pair(logged_rows.unionByName(new_rows),
                           order=["ts", "from_incoming", "seq"])


def import_feedback(sheets: DataFrame, accounts: DataFrame, name_index: DataFrame) -> DataFrame:
    """Ratings from uploaded sheets: resolved user and title, a rating from 1
    to 5, the last line per (user, item) winning."""
    resolved = resolve_items(resolve_users(sheets, accounts, "user_name"), name_index, "game_name")
    kept = resolved.where(F.col("user_id").isNotNull() & F.col("url").isNotNull()
                          & F.col("rating").between(1, 5))
    rows = kept.select("user_id", F.col("url").alias("item_url"),
                       F.col("rating").cast("double").alias("value"), "line_no", "liked", "played")
    return latest_per_pair(rows, order=["line_no"])


def register_accounts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """``(seq, username, status, user_id)`` for every signup request.

    ``taken`` if an account has the name, else ``duplicate`` if an earlier
    request asked for it, else ``ok`` with the next id after the current
    maximum, in ``seq`` order among ok requests. Names compare exactly.
    """
    taken = accounts.select("username", F.lit(True).alias("_taken"))
    first = (signups.groupBy("username").agg(F.min("seq").alias("_first_seq")))
    tagged = (signups.join(taken, "username", "left")
              .join(first, "username", "left"))
    status = (F.when(F.col("_taken").isNotNull(), F.lit(TAKEN))
              .when(F.col("seq") > F.col("_first_seq"), F.lit(DUPLICATE))
              .otherwise(F.lit(OK)))
    classified = tagged.select("seq", "username", status.alias("status"))
    max_id = accounts.agg(F.max("user_id")).first()[0] or 0
    ok = global_position(classified.where(F.col("status") == OK), [F.col("seq")], "_pos")
    ok = ok.select("seq", (F.col("_pos") + F.lit(max_id)).alias("user_id"))
    return (classified.join(ok, "seq", "left")
            .select("seq", "username", "status", "user_id"))
