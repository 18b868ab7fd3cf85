"""Camera jobs against DuckDB statements and plain-Python pixel loops."""

import pytest

from tests.conftest import assert_same_rows, bag
from vinca.plans import camera

CASES = [
    (camera.label_faces, camera.LABEL_FACES_SQL),
    (camera.smile_boxes_absolute, camera.SMILE_BOXES_ABSOLUTE_SQL),
    (camera.frame_smile_summary, camera.FRAME_SMILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duck)


def gray_loop(data, h, w):
    if data is None or len(data) != h * w * 3:
        return None
    return bytes((1868 * data[i] + 9617 * data[i + 1] + 4899 * data[i + 2] + 8192) // 16384
                 for i in range(0, len(data), 3))


def bright_box(gray, h, w, level, x0=0, y0=0, bw=None, bh=None):
    bw = w if bw is None else bw
    bh = h if bh is None else bh
    pts = [(x, y) for y in range(y0, y0 + bh) for x in range(x0, x0 + bw) if gray[y * w + x] > level]
    if not pts:
        return None
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    return (min(xs) - x0, min(ys) - y0, max(xs) - min(xs) + 1, max(ys) - min(ys) + 1)


@pytest.fixture(scope="module")
def frames(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/frames.parquet").collect()


def test_grayscale_matches_loop(spark, tables_dir, frames):
    want = [(f["frame_id"], f["height"], f["width"], gray_loop(f["data"], f["height"], f["width"]))
            for f in frames]
    assert bag(camera.grayscale_frames(spark, tables_dir).collect()) == bag(want)


def test_grayscale_unusable_frames(spark):
    from vinca.operators.camera import face_smile_labels, grayscale_frames
    # Frames made up for this test: a usable one, a missing one, a short one
    # and a single white pixel.
    good = bytes([10, 20, 30] * 4)
    rows = [(1, 2, 2, good), (2, 2, 2, None), (3, 2, 2, good[:-1]), (4, 1, 1, bytes([255, 255, 255]))]
    frames = spark.createDataFrame(rows, "frame_id long, height int, width int, data binary")
    got = {r["frame_id"]: r["gray"] for r in grayscale_frames(frames).collect()}
    assert got[1] == gray_loop(good, 2, 2) and got[2] is None and got[3] is None
    assert got[4] == bytes([255])
    labels = face_smile_labels(frames).collect()
    assert [(r["frame_id"], r["label"], r["sx"]) for r in labels] == [(4, "Smiling :)", 0)]


def test_grayscale_keeps_grey_pixels():
    from vinca.functions.pixels import bgr_to_gray
    data = bytes(v for v in range(256) for _ in range(3))
    assert bgr_to_gray(data, 16, 16).tobytes() == bytes(range(256))


def test_face_smile_chain_matches_loop(spark, tables_dir, frames):
    faces, smiles, labels = [], [], []
    for f in frames:
        h, w = f["height"], f["width"]
        g = gray_loop(f["data"], h, w)
        if g is None:
            continue
        box = bright_box(g, h, w, 64)
        if box is None:
            continue
        fid = f["frame_id"]
        faces.append((fid, fid, *box))
        s = bright_box(g, h, w, 200, *box)
        if s is not None:
            smiles.append((fid, fid, *s))
        labels.append((fid, fid, *box, "Smiling :)" if s else "Not Smiling", 1 if s else 0,
                       box[0] + s[0] if s else None, box[1] + s[1] if s else None,
                       s[2] if s else None, s[3] if s else None))
    assert bag(camera.detect_faces(spark, tables_dir).collect()) == bag(faces)
    assert bag(camera.detect_smiles(spark, tables_dir).collect()) == bag(smiles)
    assert bag(camera.face_smile_labels(spark, tables_dir).collect()) == bag(labels)
    assert faces and smiles


@pytest.mark.parametrize("job,sql", [
    (camera.grayscale_frames, camera.GRAYSCALE_FRAMES_SQL),
    (camera.detect_faces, camera.DETECT_FACES_SQL),
    (camera.detect_smiles, camera.DETECT_SMILES_SQL),
    (camera.face_smile_labels, camera.FACE_SMILE_LABELS_SQL),
], ids=["grayscale", "faces", "smiles", "labels"])
def test_frame_jobs_match_sql(spark, tables_dir, duck, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duck)
