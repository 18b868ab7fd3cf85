"""A seven-row catalog, made up for these tests, whose IDF, weights,
similarities and recommendations were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vinca.operators import blocked, catalog as cat, features as feat, ratings as rt

STOP = ["the", "and", "of"]
CATALOG = [
    (0, "u1", "Castle Keep", "i", 4.5, 200, "Build the castle and defend the castle", "Acme", "Games", "Strategy"),
    (1, "u2", "Tower Guard", "i", 4.0, 200, "Defend the tower", "Acme", "Games", "Strategy"),
    (2, "u3", "Tile Tower", "i", 3.5, 11, "A tower of tiles", "Bolt", "Games", "Puzzle"),
    (3, "u4", "tower guard", "i", 5.0, 10, None, "Bolt", "Games", "Puzzle"),
    (4, "u1", "Castle Keep HD", "i", 5.0, 999, "Duplicate row", "Acme", "Games", "Strategy"),
    (5, "u5", "Blank", "i", None, None, None, None, None, None),
    (6, "u6", "Café Beats", "i", 3.0, 500, "Café beats", "Echo", "Music", "Rhythm"),
]
SCHEMA = ("row_pos long, url string, name string, icon_url string, avg_rating double, "
          "rating_count long, description string, developer string, primary_genre string, genres string")
SIMS = {("u1", "u2"): 0.500427, ("u1", "u3"): 0.070634, ("u1", "u4"): 0.099532,
        ("u2", "u3"): 0.319994, ("u2", "u4"): 0.154924, ("u3", "u4"): 0.709660}


@pytest.fixture(scope="module")
def model(spark):
    games = spark.createDataFrame(CATALOG, SCHEMA)
    clean = cat.dedupe_catalog(games)
    return feat.fit_model(clean, cat.combined_features(clean), STOP, 2000)


def test_dedupe_and_popular(spark, model):
    assert model.n_items == 6
    assert sorted(r["url"] for r in model.catalog.collect()) == ["u1", "u2", "u3", "u4", "u5", "u6"]
    assert [r["url"] for r in cat.popular_items(model.catalog, 10).collect()] == ["u1", "u2", "u3"]


def test_name_lookup(spark, model):
    index = cat.items_by_name(model.catalog)
    names = spark.createDataFrame([("TOWER GUARD",), ("Castle Keep HD",)], "item_name string")
    got = {r["item_name"]: r["url"] for r in rt.resolve_items(names, index).collect()}
    assert got == {"TOWER GUARD": "u2", "Castle Keep HD": None}


def test_idf_and_weights(model):
    vocab = {r["term"]: r for r in model.vocabulary.collect()}
    assert len(vocab) == 15
    assert vocab["games"]["idf"] == pytest.approx(1.336472, abs=1e-6)
    assert vocab["tower"]["idf"] == pytest.approx(1.847298, abs=1e-6)
    assert vocab["castle"]["idf"] == pytest.approx(2.252763, abs=1e-6)
    w = {r["term"]: r["weight"] for r in model.weights.where("url = 'u1'").collect()}
    expected = {"castle": 0.736748, "build": 0.368374, "games": 0.218541,
                "acme": 0.302072, "defend": 0.302072, "strategy": 0.302072}
    assert w == pytest.approx(expected, abs=1e-6)
    assert model.weights.where("url = 'u5'").count() == 0


def _shards(model, path):
    """None for the shuffled path; one shard, or shards of two items each."""
    if path == "shuffled":
        return None
    cells = None if path == "blocked" else 2 * model.vocabulary.count()
    if cells is None:
        return blocked.item_shards(model.catalog, model.vocabulary, model.weights)
    return blocked.item_shards(model.catalog, model.vocabulary, model.weights, max_cells=cells)


PATHS = ["shuffled", "blocked", "sharded"]


def _current(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    data = [(u, i, float(v), ts, n) for n, (u, i, v) in enumerate(rows)]
    return spark.createDataFrame(data, "user_id long, item_url string, value double, ts timestamp, seq long")


def test_rating_checks(spark):
    values = ["1", "5", "4.5", "0", "5.5", None, "abc", "", "nan", " 4", "1e0", "05", "3,5",
              "٣", "inf", "-inf", "1_0", "4.5.1"]
    events = spark.createDataFrame([(i, "rating", v) for i, v in enumerate(values)],
                                   "seq long, interaction_type string, raw_value string")
    got = {r["raw_value"]: (r["status"], r["value"]) for r in rt.validate_ratings(events).collect()}
    assert got["1"] == ("ok", 1.0) and got["5"] == ("ok", 5.0) and got["4.5"] == ("ok", 4.5)
    assert got[" 4"] == ("ok", 4.0) and got["1e0"] == ("ok", 1.0) and got["05"] == ("ok", 5.0)
    assert got["٣"] == ("ok", 3.0)
    for v in ["0", "5.5", None, "inf", "-inf", "1_0"]:
        assert got[v] == ("out_of_range", None), v
    for v in ["abc", "", "nan", "3,5", "4.5.1"]:
        assert got[v] == ("not_a_number", None), v
    digits = {r["raw_value"]: (r["status"], r["value"])
              for r in rt.validate_ratings(events, "digits").collect()}
    assert digits["05"] == ("ok", 5.0) and digits["0"] == ("ok", 0.0) and digits["٣"] == ("ok", 3.0)
    assert digits[" 4"][0] == "not_digits" and digits["4.5"][0] == "not_digits"
    assert digits[None][0] == "not_digits" and digits[""][0] == "not_digits"


def test_upsert_keeps_latest_valid(spark):
    t0 = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [(1, t0, 7, "u1", "rating", 3.0), (2, t0 + dt.timedelta(1), 7, "u1", "rating", 5.0),
         (3, t0 + dt.timedelta(2), 7, "u1", "rating", 9.0), (3, t0 + dt.timedelta(2), 7, "u1", "rating", 9.0),
         (4, t0 + dt.timedelta(3), 7, "u1", "view", None), (5, t0, None, "u1", "rating", 4.0),
         (6, t0 + dt.timedelta(5), 7, "u1", "rating", float("nan"))],
        "seq long, ts timestamp, user_id long, item_url string, interaction_type string, value double")
    cur = rt.current_ratings(log)
    assert [(r["user_id"], r["value"], r["seq"]) for r in cur.collect()] == [(7, 5.0, 2)]
    again = rt.current_ratings(cur.withColumn("interaction_type", F.lit("rating")))
    assert sorted(again.collect()) == sorted(cur.collect())
