"""Writes that last: reruns append nothing, and later runs see earlier ones."""

from pyspark.sql import functions as F

from vinca.operators import camera
from vinca.plans import ratings


def test_views_and_ratings_share_a_log(spark, tables_dir, tmp_path):
    root = str(tmp_path / "store")
    views = ratings.log_views(spark, tables_dir, root).count()
    first = ratings.record_ratings(spark, tables_dir, root)
    rows = spark.read.parquet(f"{root}/interaction_log").count()
    assert ratings.log_views(spark, tables_dir, root).count() == views
    assert ratings.record_ratings(spark, tables_dir, root).exceptAll(first).count() == 0
    assert spark.read.parquet(f"{root}/interaction_log").count() == rows > views > 0


def test_accounts_stay_registered(spark, tables_dir, tmp_path):
    root = str(tmp_path / "store")
    accepted = ratings.register_accounts(spark, tables_dir, root).filter("status = 'ok'").count()
    again = ratings.register_accounts(spark, tables_dir, root)
    stored = spark.read.parquet(f"{root}/accounts")
    assert accepted > 0 and again.filter("status = 'ok'").count() == 0
    assert stored.count() == accepted == stored.select("user_id").distinct().count()


def test_detectors_load_once_per_worker(spark, tmp_path):
    loads = tmp_path / "loads"
    loads.mkdir()
    folder = str(loads)

    def factory():
        import os
        import tempfile
        os.close(tempfile.mkstemp(prefix=f"{os.getpid()}-", dir=folder)[0])
        return lambda gray, scale, neighbours: [(0, 0, 1, 1)]

    frames = spark.range(0, 40, 1, 40).select(
        F.col("id").alias("frame_id"), F.lit(1).alias("height"), F.lit(1).alias("width"),
        F.unhex(F.lit("010203")).alias("data"))
    assert camera.detect_faces(frames, factory).count() == 40
    workers = [p.name.split("-")[0] for p in loads.iterdir()]
    assert len(workers) == len(set(workers))
