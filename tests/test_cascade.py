"""The trained detectors against plain loops over pixels and windows."""

import itertools

import numpy as np
import pytest

from tests.conftest import data_dir
from vinca.functions.pixels import bgr_to_gray
from vinca.operators import camera
from vinca.operators.cascade import newest_model
from vinca.plans import camera as jobs
from vinca.sources.tables import read_table


def plain_windows(gray, model, factor):
    """Every window that passes, one pixel sum at a time."""
    scale = 1.0
    while True:
        w, h = round(model.width * scale), round(model.height * scale)
        if w > gray.shape[1] or h > gray.shape[0]:
            return
        step = max(1, int(scale))
        for y, x in itertools.product(range(0, gray.shape[0] - h + 1, step), range(0, gray.shape[1] - w + 1, step)):
            part = gray[y:y + h, x:x + w].astype(float)

            def mean(cells):
                left, top = int(cells[0] * scale), int(cells[1] * scale)
                right = max(int((cells[0] + cells[2]) * scale), left + 1)
                return part[top:max(int((cells[1] + cells[3]) * scale), top + 1), left:right].mean()

            if all(sum(mean(a) - mean(b) > cut * max(part.std(), 1.0) for a, b, cut in
                       zip(stage.first, stage.second, stage.cuts)) >= stage.need for stage in model.stages):
                yield x, y, w, h
        scale *= factor


def test_windows_equal_a_plain_search(spark):
    folder = data_dir("sf0.001")
    tests = read_table(spark, folder, "cascade_tests")
    frames = read_table(spark, folder, "frames").where("data is not null").orderBy("frame_id").limit(5).collect()
    for kind, factor in (("face", 1.1), ("smile", 1.7)):
        model = newest_model(tests, kind)
        for f in frames:
            gray = bgr_to_gray(f["data"], f["height"], f["width"])
            if gray is not None:
                found = {tuple(map(int, box)) for box in model().windows(gray, factor)}
                assert found == set(plain_windows(gray, model, factor))


def test_faces_lie_where_frames_are_bright(spark, tables_dir):
    bright = {r["frame_id"]: r for r in jobs.detect_faces(spark, tables_dir).collect()}
    faces = jobs.detect_faces_cascade(spark, tables_dir).collect()
    inside = [f for f in faces if (b := bright.get(f["frame_id"])) and
              b["x"] - f["w"] <= f["x"] <= b["x"] + b["w"] and b["y"] - f["h"] <= f["y"] <= b["y"] + b["h"]]
    assert len(inside) == len(faces) > len(bright) / 3
    sizes = {f["region_id"]: (f["w"], f["h"]) for f in faces}
    smiles = jobs.detect_smiles_cascade(spark, tables_dir).collect()
    assert smiles
    for s in smiles:
        w, h = sizes[s["region_id"]]
        assert 0 <= s["x"] <= w - s["w"] and 0 <= s["y"] <= h - s["h"]


def test_the_newest_model_counts(spark):
    row = dict(test_id=1, model_id=1, kind="face", win_w=2, win_h=1, stage=0, need=1,
               ax=0, ay=0, aw=1, ah=1, bx=1, by=0, bw=1, bh=1, cut=0.5)
    tests = spark.createDataFrame([row, row | {"model_id": 2, "test_id": 2, "ax": 1, "bx": 0},
                                   row | {"model_id": 9, "kind": "smile"}])
    left_dark = np.array([[0, 90]], np.uint8)
    assert newest_model(tests, "face")()(left_dark, 1.1, 0) == [(0, 0, 2, 1)]
    assert newest_model(tests, "smile")()(left_dark, 1.1, 0) == []
    with pytest.raises(ValueError):
        newest_model(tests, "cat")
    frames = spark.createDataFrame([(1, 1, 2, None)], "frame_id long, height int, width int, data binary")
    assert camera.detect_faces(frames, newest_model(tests, "face")).count() == 0
