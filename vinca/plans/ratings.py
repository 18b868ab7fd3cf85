"""Rating, view and account jobs over the interaction log and incoming events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinca.operators import catalog as cat
from vinca.operators import ratings as rt
from vinca.functions.numbers import EDGE_SPACE, ASCII_DIGITS, DECIMAL_LITERAL, UNICODE_DIGITS
from vinca.plans.catalog import CLEANED_CATALOG_SQL, ITEMS_BY_NAME_SQL
from vinca.plans.model import LIVE_FEATURES_SQL
from vinca.plans.recommender import CURRENT_RATINGS_CTE, recommend_sql
from vinca.session import fresh_dir, write_snapshot
from vinca.sources import files, store
from vinca.sources.tables import read_table


def _catalog(spark, tables_dir):
    return cat.dedupe_catalog(read_table(spark, tables_dir, "games"))


def _current(spark, tables_dir):
    return rt.current_ratings(read_table(spark, tables_dir, "interaction_log"))


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and parsed value of every typed rating."""
    return rt.validate_ratings(read_table(spark, tables_dir, "incoming_events"), "range")


def validate_ratings_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-digits rating check, without a range."""
    return rt.validate_ratings(read_table(spark, tables_dir, "incoming_events"), "digits")


def resolve_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed title resolved to the first catalog item of that title."""
    names = (read_table(spark, tables_dir, "incoming_events")
             .select("item_name").where(F.col("item_name").isNotNull()).distinct())
    index = cat.items_by_name(_catalog(spark, tables_dir))
    return rt.resolve_items(names, index).select("item_name", "url", "row_pos")


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted username resolved to its account id."""
    names = (read_table(spark, tables_dir, "incoming_events")
             .select("username").where(F.col("username").isNotNull()).distinct())
    return rt.resolve_users(names, read_table(spark, tables_dir, "accounts")).select("username", "user_id")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per user and item, written as a new snapshot."""
    return write_snapshot(_current(spark, tables_dir), "current_ratings")


def known_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, current ratings and how many name catalog items."""
    return rt.known_rating_counts(_current(spark, tables_dir), _catalog(spark, tables_dir))


def cold_start_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that get the popular list, and why."""
    counts = rt.known_rating_counts(_current(spark, tables_dir), _catalog(spark, tables_dir))
    return rt.cold_start_users(read_table(spark, tables_dir, "accounts"), counts)


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current ratings of catalog items, newest first."""
    return rt.rating_history(_current(spark, tables_dir), _catalog(spark, tables_dir))


def import_feedback_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from uploaded feedback sheets, the last line winning."""
    index = cat.items_by_name(_catalog(spark, tables_dir))
    return rt.import_feedback(read_table(spark, tables_dir, "feedback_sheets"),
                              read_table(spark, tables_dir, "accounts"), index)


def _classified(spark, tables_dir):
    index = cat.items_by_name(_catalog(spark, tables_dir))
    return rt.classify_events(read_table(spark, tables_dir, "incoming_events"),
                              read_table(spark, tables_dir, "accounts"), index)


def log_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accepted page visits appended to the interaction log under ``root`` (a
    new store by default).

    A rerun over the same events appends nothing new: seqs already in the log
    are skipped.
    """
    log_path = f"{root or fresh_dir(spark, 'ratings_store')}/interaction_log"
    store.append_new(spark, rt.accepted_views(_classified(spark, tables_dir)), log_path, "seq")
    return spark.read.parquet(log_path).where(F.col("interaction_type") == "view")


def record_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply incoming ratings in batch.

    Events are classified once. Rejected ones go to a quarantine table with
    their status, accepted ones to the interaction log, both under ``root`` (a
    new store by default) and each seq once. The new current ratings, earlier
    runs' included, are written as a fresh snapshot, which is returned.
    """
    root = root or fresh_dir(spark, "ratings_store")
    classified = write_snapshot(
        _classified(spark, tables_dir).where(F.col("interaction_type") == "rating"), "classified_ratings")
    store.append_new(spark, classified.where(F.col("status") != rt.OK), f"{root}/quarantine", "seq")
    accepted = (classified.where(F.col("status") == rt.OK)
                .select("seq", "ts", "user_id", "item_url", "interaction_type", "value"))
    store.append_new(spark, accepted, f"{root}/interaction_log", "seq")
    appended = spark.read.parquet(f"{root}/interaction_log")
    snapshot = rt.upsert_ratings(read_table(spark, tables_dir, "interaction_log"), appended)
    return write_snapshot(snapshot, "current_ratings")


def register_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Signup decisions; accepted users are appended to the accounts table
    under ``root`` (a new store by default), where later runs find them: their
    names are taken and new ids follow theirs."""
    path = f"{root or fresh_dir(spark, 'accounts_store')}/accounts"
    accounts = read_table(spark, tables_dir, "accounts").select("user_id", "username", "created_at")
    if files.exists(spark, path):
        accounts = accounts.unionByName(spark.read.parquet(path))
    decided = write_snapshot(
        rt.register_accounts(accounts, read_table(spark, tables_dir, "signup_requests")), "signup_decisions")
    (decided.where(F.col("status") == rt.OK)
     .select("user_id", "username", F.current_timestamp().alias("created_at"))
     .write.mode("append").parquet(path))
    return decided


def check_interaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored interaction with the first rule it breaks. One write parts the
    clean log (``status=ok``) from the rejected rows, which lie by status."""
    checked = rt.check_interactions(read_table(spark, tables_dir, "interaction_log"),
                                    read_table(spark, tables_dir, "accounts"), _catalog(spark, tables_dir))
    path = fresh_dir(spark, "checked_interactions")
    # Tasks keep a file open for each status, so they need not sort their rows by it.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    checked.write.partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(checked.columns)


def title_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers and ratings of every catalog title."""
    return rt.title_activity(read_table(spark, tables_dir, "interaction_log"), _catalog(spark, tables_dir))


def _parse_sql(col: str) -> str:
    """DuckDB expression: the double a typed rating spells (NULL reads as 0),
    NULL when it is not a decimal literal."""
    s = f"translate(regexp_replace({col}, '{EDGE_SPACE}', '', 'g'), '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
    return f"""(CASE WHEN {col} IS NULL THEN 0.0
      WHEN regexp_full_match({s}, '{DECIMAL_LITERAL}') THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE)
      WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity|nan)')
        THEN CASE WHEN lower({s}) LIKE '%nan' THEN 'nan'::DOUBLE
                  WHEN {s} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)"""


def _status_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 'not_a_number' "
            f"WHEN {v} BETWEEN 1 AND 5 THEN 'ok' ELSE 'out_of_range' END")


VALIDATE_RATINGS_SQL = f"""
SELECT seq, raw_value, {_status_sql('v')} AS status,
       CASE WHEN {_status_sql('v')} = 'ok' THEN v END AS value
FROM (SELECT seq, raw_value, {_parse_sql('raw_value')} AS v
      FROM (SELECT DISTINCT seq, raw_value FROM incoming_events WHERE interaction_type = 'rating'))
"""

_DIGITS_SQL = f"translate(raw_value, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
VALIDATE_RATINGS_DIGITS_SQL = f"""
SELECT seq, raw_value,
       CASE WHEN raw_value IS NOT NULL AND regexp_full_match({_DIGITS_SQL}, '[0-9]+') THEN 'ok'
            ELSE 'not_digits' END AS status,
       CASE WHEN raw_value IS NOT NULL AND regexp_full_match({_DIGITS_SQL}, '[0-9]+')
            THEN CAST({_DIGITS_SQL} AS DOUBLE) END AS value
FROM (SELECT DISTINCT seq, raw_value FROM incoming_events WHERE interaction_type = 'rating')
"""

_CTES = f"""
cat AS ({CLEANED_CATALOG_SQL}),
idx AS ({ITEMS_BY_NAME_SQL}),
{CURRENT_RATINGS_CTE}"""

RESOLVE_ITEMS_SQL = f"""
WITH {_CTES}
SELECT n.item_name, i.url, i.row_pos
FROM (SELECT DISTINCT item_name FROM incoming_events WHERE item_name IS NOT NULL) n
LEFT JOIN idx i ON i.name_key = lower(n.item_name)
"""

RESOLVE_USERS_SQL = """
SELECT n.username, a.user_id
FROM (SELECT DISTINCT username FROM incoming_events WHERE username IS NOT NULL) n
LEFT JOIN accounts a USING (username)
"""

CURRENT_RATINGS_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM cur"

KNOWN_RATING_COUNTS_SQL = f"""
WITH {_CTES}
SELECT cur.user_id, count(*) AS n_ratings, count(cat.url) AS n_known
FROM cur LEFT JOIN cat ON cat.url = cur.item_url GROUP BY cur.user_id
"""

COLD_START_USERS_SQL = f"""
WITH {_CTES},
counts AS (SELECT cur.user_id, count(*) AS n_ratings, count(cat.url) AS n_known
           FROM cur LEFT JOIN cat ON cat.url = cur.item_url GROUP BY cur.user_id)
SELECT a.user_id, CASE WHEN coalesce(c.n_ratings, 0) = 0 THEN 'no_ratings' ELSE 'no_known_item' END AS reason,
       coalesce(c.n_ratings, 0) AS n_ratings
FROM accounts a LEFT JOIN counts c USING (user_id) WHERE coalesce(c.n_known, 0) = 0
"""

RATING_HISTORY_SQL = f"""
WITH {_CTES}
SELECT cur.user_id,
       CAST(row_number() OVER (PARTITION BY cur.user_id ORDER BY cur.ts DESC, cur.seq DESC) AS INTEGER) AS pos,
       cur.item_url, cur.value, cur.ts, cat.name, cat.icon_url
FROM cur JOIN cat ON cat.url = cur.item_url
"""

IMPORT_FEEDBACK_SHEETS_SQL = f"""
WITH {_CTES},
kept AS (
  SELECT a.user_id, i.url AS item_url, CAST(f.rating AS DOUBLE) AS value, f.line_no, f.liked, f.played
  FROM feedback_sheets f JOIN accounts a ON a.username = f.user_name
  JOIN idx i ON i.name_key = lower(f.game_name)
  WHERE f.rating BETWEEN 1 AND 5)
SELECT user_id, item_url, value, line_no, liked, played FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_url ORDER BY line_no DESC) AS rn FROM kept)
WHERE rn = 1
"""

_CLASSIFIED_CTE = f"""
ev AS (SELECT DISTINCT * FROM incoming_events),
res AS (
  SELECT ev.*, a.user_id AS uid, i.url AS iurl, {_parse_sql('ev.raw_value')} AS v
  FROM ev LEFT JOIN accounts a ON a.username = ev.username
  LEFT JOIN idx i ON i.name_key = lower(ev.item_name)),
classified AS (
  SELECT seq, ts, interaction_type, uid, iurl, v,
         CASE WHEN uid IS NULL THEN 'unknown_user'
              WHEN interaction_type = 'rating' AND {_status_sql('v')} <> 'ok' THEN {_status_sql('v')}
              WHEN iurl IS NULL THEN 'unknown_item' ELSE 'ok' END AS status
  FROM res)"""

LOG_VIEWS_SQL = f"""
WITH {_CTES}, {_CLASSIFIED_CTE}
SELECT seq, ts, uid AS user_id, iurl AS item_url, 'view' AS interaction_type, CAST(NULL AS DOUBLE) AS value
FROM classified WHERE status = 'ok' AND interaction_type = 'view'
"""

RECORD_RATINGS_SQL = f"""
WITH {_CTES}, {_CLASSIFIED_CTE},
cand AS (
  SELECT user_id, item_url, value, ts, seq, false AS from_incoming FROM interaction_log
  WHERE interaction_type = 'rating' AND user_id IS NOT NULL AND item_url IS NOT NULL
    AND value BETWEEN 1 AND 5 AND NOT isnan(value)
  UNION ALL
  SELECT uid, iurl, v, ts, seq, true FROM classified WHERE status = 'ok' AND interaction_type = 'rating')
SELECT user_id, item_url, value, ts, seq, from_incoming FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_url
                               ORDER BY ts DESC, from_incoming DESC, seq DESC) AS rn FROM cand)
WHERE rn = 1
"""

REGISTER_ACCOUNTS_SQL = """
WITH s AS (
  SELECT seq, username,
         CASE WHEN username IN (SELECT username FROM accounts) THEN 'taken'
              WHEN EXISTS (SELECT 1 FROM signup_requests e WHERE e.username = r.username AND e.seq < r.seq)
                THEN 'duplicate'
              ELSE 'ok' END AS status
  FROM signup_requests r)
SELECT seq, username, status,
       CASE WHEN status = 'ok' THEN (SELECT max(user_id) FROM accounts)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS user_id
FROM s
"""

CHECK_INTERACTION_LOG_SQL = f"""
WITH cat AS ({CLEANED_CATALOG_SQL})
SELECT seq, ts, user_id, item_url, interaction_type, value,
       CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM accounts) THEN 'unknown_user'
            WHEN interaction_type = 'rating' AND (value IS NULL OR isnan(value) OR value NOT BETWEEN 1 AND 5)
              THEN 'bad_value'
            WHEN item_url IS NULL OR item_url NOT IN (SELECT url FROM cat) THEN 'unknown_item' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM interaction_log)
"""

TITLE_ACTIVITY_SQL = f"""
WITH {_CTES}
SELECT cat.url, cat.name, coalesce(v.n_views, 0) AS n_views, coalesce(v.n_viewers, 0) AS n_viewers,
       coalesce(r.n_ratings, 0) AS n_ratings, r.mean_rating
FROM cat
LEFT JOIN (SELECT item_url, count(DISTINCT seq) AS n_views, count(DISTINCT user_id) AS n_viewers
           FROM interaction_log WHERE interaction_type = 'view' GROUP BY item_url) v ON v.item_url = cat.url
LEFT JOIN (SELECT item_url, count(*) AS n_ratings, avg(value) AS mean_rating FROM cur GROUP BY item_url) r
  ON r.item_url = cat.url
"""

INGEST_INTERACTIONS_STREAM_SQL = f"""
WITH {_CTES}, {_CLASSIFIED_CTE}
SELECT seq, ts, status, CASE WHEN status = 'ok' THEN uid END AS user_id,
       CASE WHEN status = 'ok' THEN iurl END AS item_url, interaction_type,
       CASE WHEN status = 'ok' AND interaction_type = 'rating' THEN v END AS value
FROM classified
"""

_RECORDED_CTE = f"""
cat0 AS ({CLEANED_CATALOG_SQL}),
idx AS ({ITEMS_BY_NAME_SQL.replace("FROM (" + CLEANED_CATALOG_SQL + ")", "FROM cat0")}),
{_CLASSIFIED_CTE},
recorded AS (
  SELECT user_id, item_url, value, ts, seq, false AS from_incoming FROM interaction_log
  WHERE interaction_type = 'rating' AND user_id IS NOT NULL AND item_url IS NOT NULL
    AND value BETWEEN 1 AND 5 AND NOT isnan(value)
  UNION ALL
  SELECT uid, iurl, v, ts, seq, true FROM classified WHERE status = 'ok' AND interaction_type = 'rating'),
cur AS (
  SELECT user_id, item_url, value, ts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_url
                                 ORDER BY ts DESC, from_incoming DESC, seq DESC) AS rn FROM recorded)
  WHERE rn = 1)"""

REFRESH_RECOMMENDATIONS_STREAM_SQL = recommend_sql(
    LIVE_FEATURES_SQL, 2000, current_cte=_RECORDED_CTE,
    users="SELECT DISTINCT uid AS user_id FROM classified WHERE status = 'ok' AND interaction_type = 'rating'")

_GROWN_ACCOUNTS_CTE = f"""
decided AS ({REGISTER_ACCOUNTS_SQL}),
grown AS (SELECT user_id, username FROM accounts
          UNION ALL SELECT user_id, username FROM decided WHERE status = 'ok')"""

RUN_STORE_DAY_SQL = recommend_sql(
    LIVE_FEATURES_SQL, 2000, users="SELECT user_id FROM grown",
    current_cte=f"{_GROWN_ACCOUNTS_CTE}, {_RECORDED_CTE.replace('accounts a ON', 'grown a ON')}")
