"""Streams equal their batch jobs after a stop and restart, with files
delivered out of order and rows delivered twice."""

import os
import random
import tempfile

import pytest

from tests.conftest import bag
from vinca.operators import camera as cam
from vinca.operators import ratings as rt
from vinca.plans.model import fit
from vinca.sources.tables import SCHEMAS, read_table
from vinca.streaming import camera as s_cam
from vinca.streaming import ratings as s_rt


def split_delivery(spark, tables_dir, name, parts=6, seed=7):
    """Write the table as ``parts`` files in shuffled order, a few rows
    repeated in a later file, under a fresh folder; returns (folder, files)."""
    rows = read_table(spark, tables_dir, name).collect()
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    for i in range(1, parts):
        chunks[i] = chunks[i] + chunks[i - 1][:5]
    folder = tempfile.mkdtemp(prefix="vinca-stream-in-")
    staging = tempfile.mkdtemp(prefix="vinca-stream-stage-")
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(staging, f"part{i}")
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


def deliver(folder, files, name):
    """Move the given written files into the stream's input folder."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for path in files:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(target, f"{os.path.basename(path)}-{f}"))


def run_in_two_halves(spark, tables_dir, name, start_stream):
    folder, files = split_delivery(spark, tables_dir, name)
    root = tempfile.mkdtemp(prefix="vinca-stream-out-")
    from vinca.sources.tables import read_stream
    deliver(folder, files[3:], name)
    start_stream(read_stream(spark, folder, name, max_files_per_trigger=1), root)
    deliver(folder, files[:3], name)
    start_stream(read_stream(spark, folder, name, max_files_per_trigger=1), root)
    start_stream(read_stream(spark, folder, name, max_files_per_trigger=1), root)
    return root


def test_current_ratings_stream_equals_batch(spark, tables_dir):
    root = run_in_two_halves(spark, tables_dir, "interaction_log", s_rt.current_ratings_stream)
    got = s_rt.read_current_ratings(spark, root)
    want = rt.current_ratings(read_table(spark, tables_dir, "interaction_log"))
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_camera_stream_equals_batch(spark, tables_dir):
    root = run_in_two_halves(spark, tables_dir, "frames", s_cam.labels_stream)
    got = s_cam.read_labels(spark, root)
    want = cam.face_smile_labels(read_table(spark, tables_dir, "frames"))
    assert bag(got.collect()) == bag(want.collect())
