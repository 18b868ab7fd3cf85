"""The face camera as batch jobs over frame and detection tables.

Frames are independent, so detection is a map-only job: one ``mapInPandas``
pass converts each frame to grey, runs the face detector, crops every face and
runs the smile detector inside it. No shuffle moves the pixels, and each
detector is built once per Python worker, not per frame.

A detector is any callable ``detector(gray, scale_factor, min_neighbors)``
returning boxes ``(x, y, w, h)``; jobs take a zero-argument factory that
builds it, so a model file is loaded once per worker.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.functions.pixels import bgr_to_gray, gray_bytes
from vinca.session import ship_package

Box = tuple[int, int, int, int]
Detector = Callable[[np.ndarray, float, int], Iterable[Box]]
DetectorFactory = Callable[[], Detector]

FACE_SCALE_FACTOR, FACE_MIN_NEIGHBORS = 1.1, 5
SMILE_SCALE_FACTOR, SMILE_MIN_NEIGHBORS = 1.7, 22
SMILING, NOT_SMILING = "Smiling :)", "Not Smiling"
# Region ids: the k-th box of a frame (from 0) gets frame_id + k * REGION_STRIDE,
# so a frame's first box carries the frame's own id.
REGION_STRIDE = 1 << 40

_BUILT: dict[str, Detector] = {}


class OncePerWorker:
    """A factory whose detector each Python worker builds once, whatever the
    caller passes. Tasks get new copies of the factory, so the name given here
    is what they share."""

    def __init__(self, factory: DetectorFactory):
        self.name, self.factory = getattr(factory, "name", None) or uuid.uuid4().hex, factory

    def __call__(self) -> Detector:
        if self.name not in _BUILT:
            while len(_BUILT) >= 8:
                _BUILT.pop(next(iter(_BUILT)))
            _BUILT[self.name] = self.factory()
        return _BUILT[self.name]


class ThresholdBoxDetector:
    """The bounding box of all pixels brighter than ``level``; at most one box.

    A simple detector for planted bright shapes; it ignores the scale and
    neighbour parameters.
    """

    def __init__(self, level: int):
        self.level = level

    def __call__(self, gray: np.ndarray, scale_factor: float, min_neighbors: int) -> list[Box]:
        ys, xs = np.nonzero(gray > self.level)
        if len(xs) == 0:
            return []
        x0, y0 = int(xs.min()), int(ys.min())
        return [(x0, y0, int(xs.max()) - x0 + 1, int(ys.max()) - y0 + 1)]


def face_stub_factory() -> Detector:
    """The face detector for planted frames: pixels brighter than 64."""
    return ThresholdBoxDetector(64)


def smile_stub_factory() -> Detector:
    """The smile detector for planted frames: pixels brighter than 200."""
    return ThresholdBoxDetector(200)


def grayscale_frames(frames: DataFrame) -> DataFrame:
    """``(frame_id, height, width, gray)``; gray is NULL for unusable data."""
    ship_package(frames.sparkSession)
    return frames.select("frame_id", "height", "width",
                         gray_bytes("data", "height", "width").alias("gray"))


FACE_SCHEMA = "frame_id long, region_id long, x int, y int, w int, h int"
SMILE_SCHEMA = "frame_id long, region_id long, x int, y int, w int, h int"
LABEL_SCHEMA = ("frame_id long, region_id long, x int, y int, w int, h int, label string, "
                "n_smiles long, sx int, sy int, sw int, sh int")


def _frames_in(batches: Iterator[pd.DataFrame]):
    for pdf in batches:
        for fid, h, w, data in zip(pdf["frame_id"], pdf["height"], pdf["width"], pdf["data"]):
            gray = bgr_to_gray(data, int(h), int(w)) if data is not None else None
            if gray is not None:
                yield int(fid), gray


def _faces(face: Detector, fid: int, gray: np.ndarray):
    for k, (x, y, w, h) in enumerate(face(gray, FACE_SCALE_FACTOR, FACE_MIN_NEIGHBORS)):
        yield fid + k * REGION_STRIDE, int(x), int(y), int(w), int(h)


def _smiles(smile: Detector, gray: np.ndarray, box):
    x, y, w, h = box
    crop = gray[y:y + h, x:x + w]
    if crop.size == 0:
        return []
    return [tuple(int(v) for v in b) for b in smile(crop, SMILE_SCALE_FACTOR, SMILE_MIN_NEIGHBORS)]


def detect_faces(frames: DataFrame, face_factory: DetectorFactory = face_stub_factory) -> DataFrame:
    """One row per face box the detector finds in a frame's grey image."""
    load_face = OncePerWorker(face_factory)

    def run(batches):
        face = load_face()
        for batch in batches:
            rows = [(fid, *f) for fid, gray in _frames_in([batch]) for f in _faces(face, fid, gray)]
            yield pd.DataFrame(rows, columns=["frame_id", "region_id", "x", "y", "w", "h"])
    ship_package(frames.sparkSession)
    return frames.select("frame_id", "height", "width", "data").mapInPandas(run, FACE_SCHEMA)


def detect_smiles(frames: DataFrame, face_factory: DetectorFactory = face_stub_factory,
                  smile_factory: DetectorFactory = smile_stub_factory) -> DataFrame:
    """One row per smile box inside each face box, relative to the face."""
    load_face, load_smile = OncePerWorker(face_factory), OncePerWorker(smile_factory)

    def run(batches):
        face, smile = load_face(), load_smile()
        for batch in batches:
            rows = []
            for fid, gray in _frames_in([batch]):
                for rid, x, y, w, h in _faces(face, fid, gray):
                    rows.extend((fid, rid, *s) for s in _smiles(smile, gray, (x, y, w, h)))
            yield pd.DataFrame(rows, columns=["frame_id", "region_id", "x", "y", "w", "h"])
    ship_package(frames.sparkSession)
    return frames.select("frame_id", "height", "width", "data").mapInPandas(run, SMILE_SCHEMA)


def face_smile_labels(frames: DataFrame, face_factory: DetectorFactory = face_stub_factory,
                      smile_factory: DetectorFactory = smile_stub_factory) -> DataFrame:
    """One row per face: its label, smile count and first smile box in frame
    coordinates (NULL without a smile)."""
    load_face, load_smile = OncePerWorker(face_factory), OncePerWorker(smile_factory)

    def run(batches):
        face, smile = load_face(), load_smile()
        for batch in batches:
            rows = []
            for fid, gray in _frames_in([batch]):
                for rid, x, y, w, h in _faces(face, fid, gray):
                    found = sorted(_smiles(smile, gray, (x, y, w, h)))
                    first = found[0] if found else None
                    rows.append((fid, rid, x, y, w, h, SMILING if found else NOT_SMILING, len(found),
                                 x + first[0] if first else None, y + first[1] if first else None,
                                 first[2] if first else None, first[3] if first else None))
            cols = ["frame_id", "region_id", "x", "y", "w", "h", "label", "n_smiles", "sx", "sy", "sw", "sh"]
            pdf = pd.DataFrame(rows, columns=cols)
            for c in ["sx", "sy", "sw", "sh"]:
                pdf[c] = pdf[c].astype("Int32")
            yield pdf
    ship_package(frames.sparkSession)
    return frames.select("frame_id", "height", "width", "data").mapInPandas(run, LABEL_SCHEMA)


def _distinct_detections(detections: DataFrame, kind: str) -> DataFrame:
    return detections.where(F.col("kind") == kind).dropDuplicates(["det_id"])


def label_faces(detections: DataFrame) -> DataFrame:
    """``(det_id, frame_id, x, y, w, h, n_smiles, label)`` for stored faces."""
    faces = _distinct_detections(detections, "face")
    smiles = (_distinct_detections(detections, "smile")
              .groupBy(F.col("parent_id").alias("det_id"))
              .agg(F.count(F.lit(1)).alias("n_smiles")))
    return (faces.join(smiles, "det_id", "left")
            .select("det_id", "frame_id", "x", "y", "w", "h",
                    F.coalesce(F.col("n_smiles"), F.lit(0)).alias("n_smiles"),
                    F.when(F.col("n_smiles") > 0, F.lit(SMILING)).otherwise(F.lit(NOT_SMILING))
                    .alias("label")))


def smile_boxes_absolute(detections: DataFrame) -> DataFrame:
    """Stored smile boxes moved to frame coordinates at their face's offset."""
    faces = _distinct_detections(detections, "face").select(
        F.col("det_id").alias("face_id"), "frame_id", F.col("x").alias("fx"), F.col("y").alias("fy"))
    smiles = _distinct_detections(detections, "smile").select(
        "det_id", F.col("parent_id").alias("face_id"), "x", "y", "w", "h")
    return (smiles.join(faces, "face_id")
            .select("det_id", "face_id", "frame_id", (F.col("fx") + F.col("x")).alias("x"),
                    (F.col("fy") + F.col("y")).alias("y"), "w", "h"))


def frame_smile_summary(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Faces and smiling faces per stored frame; 0 and 0 without detections."""
    per_frame = (label_faces(detections).groupBy("frame_id")
                 .agg(F.count(F.lit(1)).alias("n_faces"),
                      F.count(F.when(F.col("label") == SMILING, 1)).alias("n_smiling")))
    return (frames.select("frame_id", "camera_id", "captured_at")
            .join(per_frame, "frame_id", "left")
            .select("frame_id", "camera_id", "captured_at",
                    F.coalesce(F.col("n_faces"), F.lit(0)).alias("n_faces"),
                    F.coalesce(F.col("n_smiling"), F.lit(0)).alias("n_smiling")))
