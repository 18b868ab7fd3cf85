"""Face labels for frames arriving as a stream.

No state passes between frames, so the stream is the batch job applied to
each micro-batch: one map-only pass per frame, with each detector built once
per worker. The stream keeps no state; a frame delivered twice yields the
same rows twice, and reading the labels keeps one row per face.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinca.operators import camera as cam
from vinca.streaming.common import read_batches, run_available, write_batch


def labels_stream(frame_stream: DataFrame, root: str,
                  face_factory: cam.DetectorFactory = cam.face_stub_factory,
                  smile_factory: cam.DetectorFactory = cam.smile_stub_factory) -> None:
    """Label the faces of every arriving frame, until nothing is left."""
    labelled = cam.face_smile_labels(frame_stream, face_factory, smile_factory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "labels", batch_id)

    run_available(labelled, f"{root}/checkpoint", handle)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """The face labels so far, one row per face."""
    rows = read_batches(spark, root, "labels", cam.LABEL_SCHEMA).drop("batch_id")
    return rows.dropDuplicates(["frame_id", "region_id"])
