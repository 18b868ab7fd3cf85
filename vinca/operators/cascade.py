"""A trained cascade detector over grey frames.

A model is a list of rectangle tests in a small window of cells. Each test asks
whether one rectangle is brighter than another by so many standard deviations of
the window's grey values. Tests come in stages, and a window that fails a stage is
not looked at again. Windows of every size and place are tested together: sums
over rectangles are differences in running sums of the frame, so a test costs the
same at every size. Windows that pass lie in heaps around what they found; each
heap with enough of them becomes one box.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT = 1.0        # standard deviations below this count as this, so noise stays flat
SAME_PLACE = 0.5  # of the joint area that two windows of one heap share


@dataclass(frozen=True)
class Stage:
    """Tests of which ``need`` must hold. Rows of ``first`` and ``second`` are
    rectangles (left, top, width, height) in cells."""
    need: int
    first: np.ndarray
    second: np.ndarray
    cuts: np.ndarray


@dataclass(frozen=True)
class CascadeModel:
    """A factory of detectors for one trained model; ``name`` tells models apart."""
    name: str
    width: int
    height: int
    stages: tuple[Stage, ...]

    def __call__(self) -> "CascadeDetector":
        return CascadeDetector(self)


def newest_model(tests: DataFrame, kind: str) -> CascadeModel:
    """The model of ``kind`` with the largest id. Tests that are stored twice
    count once; a model's rows are few, whatever the size of the data."""
    mine = tests.where(F.col("kind") == kind)
    latest = mine.agg(F.max("model_id")).first()[0]
    if latest is None:
        raise ValueError(f"no {kind} model")
    rows = mine.where(F.col("model_id") == latest).dropDuplicates(["test_id"]).orderBy("stage", "test_id").collect()
    stages = []
    for number in sorted({r["stage"] for r in rows}):
        own = [r for r in rows if r["stage"] == number]
        first, second = (np.array([[r[side + c] for c in "xywh"] for r in own]) for side in "ab")
        stages.append(Stage(own[0]["need"], first, second, np.array([r["cut"] for r in own])))
    return CascadeModel(f"{kind}-{latest}-{hash(tuple(rows))}", rows[0]["win_w"], rows[0]["win_h"], tuple(stages))


def running_sums(values: np.ndarray) -> np.ndarray:
    """``sums[y, x]`` is the sum of all values above and left of (x, y)."""
    return np.pad(values.astype(np.int64).cumsum(0).cumsum(1), ((1, 0), (1, 0)))


def _sum_in(sums: np.ndarray, x, y, w, h):
    return sums[y + h, x + w] - sums[y, x + w] - sums[y + h, x] + sums[y, x]


def heaps(boxes: np.ndarray) -> list[np.ndarray]:
    """Numbers of the boxes that belong together: those linked by pairs that share
    at least ``SAME_PLACE`` of their joint area."""
    area, left, found = boxes[:, 2] * boxes[:, 3], np.ones(len(boxes), bool), []
    while left.any():
        heap, edge = [], [int(np.argmax(left))]
        left[edge[0]] = False
        while edge:
            i = edge.pop()
            heap.append(i)
            rest = np.flatnonzero(left)
            x, y, w, h = boxes[i]
            bx, by, bw, bh = boxes[rest].T
            common = (np.clip(np.minimum(x + w, bx + bw) - np.maximum(x, bx), 0, None)
                      * np.clip(np.minimum(y + h, by + bh) - np.maximum(y, by), 0, None))
            near = rest[common >= SAME_PLACE * (area[i] + area[rest] - common)]
            left[near] = False
            edge += near.tolist()
        found.append(np.sort(heap))
    return found


class CascadeDetector:
    """``detector(gray, scale_factor, min_neighbors)`` gives boxes (x, y, w, h), from
    left to right. Windows grow by ``scale_factor`` from the model's own size on; a
    box stands for a window with at least ``min_neighbors`` others around it."""

    def __init__(self, model: CascadeModel):
        self.model = model

    def windows(self, gray: np.ndarray, scale_factor: float) -> np.ndarray:
        """All windows that pass every stage."""
        sums, squares = running_sums(gray), running_sums(gray.astype(np.int64) ** 2)
        model, scale, passed = self.model, 1.0, [np.zeros((0, 4), np.int64)]
        while True:
            width, height = round(model.width * scale), round(model.height * scale)
            if width > gray.shape[1] or height > gray.shape[0]:
                return np.concatenate(passed)
            step = max(1, int(scale))
            y, x = (a.ravel() for a in np.mgrid[0:gray.shape[0] - height + 1:step, 0:gray.shape[1] - width + 1:step])
            size = width * height
            mean = _sum_in(sums, x, y, width, height) / size
            spread = np.sqrt(np.maximum(_sum_in(squares, x, y, width, height) / size - mean ** 2, FLAT ** 2))
            for stage in model.stages:
                held = np.zeros(len(x), np.int64)
                for a, b, cut in zip(stage.first, stage.second, stage.cuts):
                    held += self._mean_in(sums, x, y, a, scale) - self._mean_in(sums, x, y, b, scale) > cut * spread
                kept = held >= stage.need
                x, y, spread = x[kept], y[kept], spread[kept]
            passed.append(np.stack([x, y, np.full(len(x), width), np.full(len(x), height)], axis=1))
            scale *= scale_factor

    @staticmethod
    def _mean_in(sums, x, y, cells, scale):
        left, top = (int(c * scale) for c in cells[:2])
        right, bottom = (max(int((c + n) * scale), at + 1) for c, n, at in zip(cells[:2], cells[2:], (left, top)))
        return _sum_in(sums, x + left, y + top, right - left, bottom - top) / ((right - left) * (bottom - top))

    def __call__(self, gray: np.ndarray, scale_factor: float, min_neighbors: int) -> list[tuple[int, int, int, int]]:
        if scale_factor <= 1:
            raise ValueError("scale_factor must be above 1")
        boxes = self.windows(gray, scale_factor)
        return sorted(tuple(int(v) for v in boxes[heap].mean(axis=0).round())
                      for heap in heaps(boxes) if len(heap) > min_neighbors)
