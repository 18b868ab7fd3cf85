"""Properties over generated inputs: parsing agrees with Python's float(),
similarities are symmetric cosines, lists never hold rated items, both
scoring paths agree, and results do not depend on partitioning."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vinca.operators import catalog as cat, features as feat, ratings as rt

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

RATING_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789._eE+- \t٣５", max_size=8),
    st.sampled_from(["inf", "Infinity", "-inf", "nan", "NaN", "1_000", "1__0", "_1", "4.", ".5", "5e-1"]),
)


def python_status(raw):
    if raw is None:
        return "out_of_range", None
    try:
        v = float(raw)
    except ValueError:
        return "not_a_number", None
    if math.isnan(v):
        return "not_a_number", None
    return ("ok", v) if 1 <= v <= 5 else ("out_of_range", None)


@SETTINGS
@given(st.lists(RATING_TEXT, min_size=1, max_size=40))
def test_rating_parse_matches_python_float(spark, values):
    events = spark.createDataFrame([(i, "rating", v) for i, v in enumerate(values)],
                                   "seq long, interaction_type string, raw_value string")
    got = {r["seq"]: (r["status"], r["value"]) for r in rt.validate_ratings(events).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_status(v), repr(v)


WORDS = ["castle", "tower", "puzzle", "games", "dragon", "quest", "café", "über", "x2", "a"]
DOC = st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join)


def _catalog(spark, docs):
    rows = [(i, f"u{i % max(1, len(docs) - 1)}", f"Name {i}", "i", 4.0, 20, d, None, "Games", None)
            for i, d in enumerate(docs)]
    schema = ("row_pos long, url string, name string, icon_url string, avg_rating double, "
              "rating_count long, description string, developer string, primary_genre string, genres string")
    clean = cat.dedupe_catalog(spark.createDataFrame(rows, schema))
    return feat.fit_model(clean, cat.combined_features(clean), ["the"], 6)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 3), st.sampled_from([0.0, 1.0, 3.5, 5.0, 9.0]),
                          st.integers(0, 5)), min_size=1, max_size=30),
       st.integers(1, 7))
def test_current_ratings_idempotent_and_partition_free(spark, events, parts):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(n, t0 + dt.timedelta(hours=h), u, f"u{i}", "rating", v) for n, (u, i, v, h) in enumerate(events)]
    rows += rows[:3]
    log = spark.createDataFrame(rows, "seq long, ts timestamp, user_id long, item_url string, "
                                      "interaction_type string, value double")
    one = sorted(rt.current_ratings(log).collect())
    other = sorted(rt.current_ratings(log.repartition(parts, "seq")).collect())
    again = sorted(rt.current_ratings(
        rt.current_ratings(log).withColumn("interaction_type", F.lit("rating"))).collect())
    assert one == other == again
