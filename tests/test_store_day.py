"""The store's day: one whole run, repeated and interrupted runs, and the reports
over the stored log."""

import pytest
from vinca.plans import ratings
from vinca.sources.tables import SCHEMAS


def small_store(spark, folder, events):
    """A made-up store: three titles, one user, and the given ratings."""
    def save(name, rows):
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]) \
            .coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    if not events:
        save("games", [{"row_pos": i, "url": f"u{i}", "name": f"Title {i}", "description": f"castle number{i} dragon"}
                       for i in range(3)])
        save("accounts", [{"user_id": 1, "username": "ann"}])
        save("interaction_log", [])
    save("incoming_events", [{"seq": i, "username": "ann", "item_name": f"title {i}", "interaction_type": "rating",
                              "raw_value": "4", "ts": __import__("datetime").datetime(2024, 1, 1 + i)} for i in events])


def test_checking_clean_rows_again_finds_them_clean(spark, tables_dir):
    checked = ratings.check_interaction_log(spark, tables_dir)
    from vinca.operators import ratings as rt
    from vinca.sources.tables import read_table
    again = rt.check_interactions(checked.where("status = 'ok'").drop("status"),
                                  read_table(spark, tables_dir, "accounts"), ratings._catalog(spark, tables_dir))
    assert again.where("status <> 'ok'").count() == 0 < again.count() < checked.count()
