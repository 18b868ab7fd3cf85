"""Catalog CSV ingest and the table store, on files the tests write."""

import csv
import os
import random
import tempfile

import pytest

from vinca.operators.catalog import MissingColumnsError
from vinca.sources import catalog_csv, store

# A small catalog made up for these tests, with the awkward cells a scraped
# file has: a quoted line break, doubled quotes, NA markers and a float count.
HEADERS = ["URL", "Name", "Icon URL", "Average User Rating", "User Rating Count",
           "Description", "Developer", "Primary Genre", "Genres", "Extra"]
ROWS = [
    ["u1", "Castle Keep", "i1", "4.5", "200", "Build the castle\nand defend it", "Acme", "Games",
     "Strategy", "x"],
    ["u2", "Tower \"Guard\"", "i2", "NA", "200.0", "Defend, the tower", "Acme", "Games", "Strategy", ""],
    ["u3", " Tile Tower ", "i3", "NaN", "abc", "", "N/A", "Games", "Puzzle", "y"],
    ["u1", "Dup", "i4", "5", "10", "  spaced  ", "Bolt", "null", "Puzzle", "z"],
]


def write_csv(folder, headers, rows):
    path = os.path.join(folder, "catalog.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(headers)
        w.writerows(rows)
    return path


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vinca-csv-")
    path = write_csv(folder, HEADERS, ROWS)
    out = catalog_csv.ingest_catalog_csv(spark, path, os.path.join(folder, "table"))
    rows = sorted(out.collect(), key=lambda r: r["row_pos"])
    assert [r["row_pos"] for r in rows] == [0, 1, 2, 3]
    assert rows[0]["description"] == "Build the castle\nand defend it"
    assert rows[1]["name"] == 'Tower "Guard"' and rows[1]["avg_rating"] is None
    assert rows[1]["rating_count"] == 200 and rows[1]["Extra"] is None
    assert rows[2]["name"] == " Tile Tower " and rows[2]["avg_rating"] is None
    assert rows[2]["rating_count"] is None and rows[2]["description"] is None
    assert rows[2]["developer"] is None
    assert rows[3]["description"] == "  spaced  " and rows[3]["primary_genre"] is None
    assert rows[3]["url"] == "u1"


@pytest.mark.parametrize("part_bytes", ["1g", "700b", "64b"])
def test_one_file_read_by_many_tasks(spark, part_bytes):
    """Made-up rows full of quotes and line breaks come out the same, wherever
    the file is cut."""
    rng = random.Random(4)
    pieces = ['"', '""', "\n", "\n\n", "\r\n", ",", "word", "é", " "]
    rows = [[f"u{i}", *("x" + "".join(rng.choices(pieces, k=rng.randrange(12))) + "x" for _ in HEADERS[1:])]
            for i in range(120)]
    path = write_csv(tempfile.mkdtemp(prefix="vinca-csv-"), HEADERS, rows)
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": part_bytes}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert (spark.read.text(path).rdd.getNumPartitions() > 8) == (part_bytes != "1g")
        found = catalog_csv.read_catalog_csv(spark, path).orderBy("row_pos").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [[r["url"], r["name"], r["description"], r["Extra"]] for r in found] == \
        [[r[0], r[1], r[5], r[9]] for r in rows]


def test_missing_header_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="vinca-csv-")
    headers = [h for h in HEADERS if h not in ("Developer", "Genres")]
    rows = [[v for h, v in zip(HEADERS, r) if h not in ("Developer", "Genres")] for r in ROWS]
    path = write_csv(folder, headers, rows)
    assert sorted(r["missing"] for r in catalog_csv.missing_headers(spark, path).collect()) == \
        ["Developer", "Genres"]
    with pytest.raises(MissingColumnsError) as err:
        catalog_csv.read_catalog_csv(spark, path)
    assert err.value.missing == ["Developer", "Genres"]


def test_header_match_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="vinca-csv-")
    headers = ["url" if h == "URL" else h for h in HEADERS]
    path = write_csv(folder, headers, ROWS)
    assert [r["missing"] for r in catalog_csv.missing_headers(spark, path).collect()] == ["URL"]


def test_init_store_twice_and_after_partial_write(spark):
    games = spark.createDataFrame([(0, "u1", "a"), (1, "u1", "b")], "row_pos long, url string, name string")
    root = tempfile.mkdtemp(prefix="vinca-store-")
    assert store.init_store(spark, root, games) == {"accounts": True, "interactions": True, "catalog": True}
    assert store.init_store(spark, root, games) == {"accounts": False, "interactions": False,
                                                    "catalog": False}
    assert sorted(store.read_store_table(spark, root, "catalog").collect()) == sorted(games.collect())
    assert store.read_store_table(spark, root, "accounts").count() == 0

    other = tempfile.mkdtemp(prefix="vinca-store-")
    kept = spark.createDataFrame([(7, "kept", None)], store.ACCOUNTS_SCHEMA)
    assert store.write_if_absent(kept, f"{other}/accounts")
    # A catalog write that stopped before its commit marker.
    spark.createDataFrame([(9, "stale", "x")], "row_pos long, url string, name string") \
        .write.parquet(f"{other}/catalog/attempt-stopped")
    wrote = store.init_store(spark, other, games)
    assert wrote == {"accounts": False, "interactions": True, "catalog": True}
    assert [r["username"] for r in store.read_store_table(spark, other, "accounts").collect()] == ["kept"]
    assert store.read_store_table(spark, other, "catalog").count() == 2


def test_append_new_appends_each_key_once(spark):
    root = tempfile.mkdtemp(prefix="vinca-log-")
    path = f"{root}/views"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, item_url string")
    store.append_new(spark, rows, path, "seq")
    store.append_new(spark, rows, path, "seq")
    more = spark.createDataFrame([(2, "b"), (3, "c")], "seq long, item_url string")
    store.append_new(spark, more, path, "seq")
    assert sorted(r["seq"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
