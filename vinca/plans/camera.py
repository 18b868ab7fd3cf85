"""Camera jobs over stored frames and detections.

The frame jobs use the threshold detectors (faces: pixels above 64; smiles:
pixels above 200) unless a caller passes detector factories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinca.operators import camera as cam
from vinca.operators.cascade import newest_model
from vinca.sources.tables import read_table


def grayscale_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame as one grey byte per pixel."""
    return cam.grayscale_frames(read_table(spark, tables_dir, "frames"))


def detect_faces(spark: SparkSession, tables_dir: str,
                 face_factory: cam.DetectorFactory = cam.face_stub_factory) -> DataFrame:
    """Face boxes in every frame."""
    return cam.detect_faces(read_table(spark, tables_dir, "frames"), face_factory)


def detect_smiles(spark: SparkSession, tables_dir: str,
                  face_factory: cam.DetectorFactory = cam.face_stub_factory,
                  smile_factory: cam.DetectorFactory = cam.smile_stub_factory) -> DataFrame:
    """Smile boxes inside every face box, relative to the face."""
    return cam.detect_smiles(read_table(spark, tables_dir, "frames"), face_factory, smile_factory)


def face_smile_labels(spark: SparkSession, tables_dir: str,
                      face_factory: cam.DetectorFactory = cam.face_stub_factory,
                      smile_factory: cam.DetectorFactory = cam.smile_stub_factory) -> DataFrame:
    """Faces found in frames, each labelled by whether a smile lies in it."""
    return cam.face_smile_labels(read_table(spark, tables_dir, "frames"), face_factory, smile_factory)


def detect_faces_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Face boxes in every frame by the newest trained face model."""
    face = newest_model(read_table(spark, tables_dir, "cascade_tests"), "face")
    return cam.detect_faces(read_table(spark, tables_dir, "frames"), face)


def detect_smiles_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smile boxes inside the faces found by the newest trained models,
    relative to the face."""
    tests = read_table(spark, tables_dir, "cascade_tests")
    return cam.detect_smiles(read_table(spark, tables_dir, "frames"), newest_model(tests, "face"),
                             newest_model(tests, "smile"))


def label_faces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored face boxes labelled by their stored smile boxes."""
    return cam.label_faces(read_table(spark, tables_dir, "detections"))


def smile_boxes_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored smile boxes in frame coordinates."""
    return cam.smile_boxes_absolute(read_table(spark, tables_dir, "detections"))


def frame_smile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faces and smiling faces counted per stored frame."""
    return cam.frame_smile_summary(read_table(spark, tables_dir, "frames"),
                                   read_table(spark, tables_dir, "detections"))


_FACES = "(SELECT DISTINCT * FROM detections WHERE kind = 'face')"
_SMILES = "(SELECT DISTINCT * FROM detections WHERE kind = 'smile')"
LABEL_FACES_SQL = f"""
SELECT f.det_id, f.frame_id, f.x, f.y, f.w, f.h, count(s.det_id) AS n_smiles,
       CASE WHEN count(s.det_id) > 0 THEN 'Smiling :)' ELSE 'Not Smiling' END AS label
FROM {_FACES} f LEFT JOIN {_SMILES} s ON s.parent_id = f.det_id
GROUP BY f.det_id, f.frame_id, f.x, f.y, f.w, f.h
"""
SMILE_BOXES_ABSOLUTE_SQL = f"""
SELECT s.det_id, f.det_id AS face_id, f.frame_id, f.x + s.x AS x, f.y + s.y AS y, s.w, s.h
FROM {_SMILES} s JOIN {_FACES} f ON f.det_id = s.parent_id
"""
FRAME_SMILE_SUMMARY_SQL = f"""
SELECT fr.frame_id, fr.camera_id, fr.captured_at, coalesce(l.n_faces, 0) AS n_faces,
       coalesce(l.n_smiling, 0) AS n_smiling
FROM frames fr LEFT JOIN (
  SELECT frame_id, count(*) AS n_faces, count(*) FILTER (WHERE label = 'Smiling :)') AS n_smiling
  FROM ({LABEL_FACES_SQL}) GROUP BY frame_id) l USING (frame_id)
"""


# Grey values per frame as a DuckDB list: each pixel's three bytes are read
# from the hex of the colour bytes and weighted as the pixel conversion does.
_GRAY = """(
  SELECT frame_id, height, width,
         CASE WHEN data IS NOT NULL AND octet_length(data) = height * width * 3 THEN
           list_transform(range(height * width), lambda i:
             (1868 * ('0x' || substr(hx, 6 * i + 1, 2))::INTEGER
              + 9617 * ('0x' || substr(hx, 6 * i + 3, 2))::INTEGER
              + 4899 * ('0x' || substr(hx, 6 * i + 5, 2))::INTEGER + 8192) // 16384)
         END AS g
  FROM (SELECT *, hex(data) AS hx FROM frames))"""

GRAYSCALE_FRAMES_SQL = f"""
SELECT frame_id, height, width,
       CASE WHEN g IS NOT NULL THEN unhex(array_to_string(list_transform(g, lambda v: printf('%02X', v)), ''))
       END AS gray
FROM {_GRAY}
"""

_FACES = f"""(
  SELECT frame_id, width, g, list_min(xs) AS x, list_min(ys) AS y,
         list_max(xs) - list_min(xs) + 1 AS w, list_max(ys) - list_min(ys) + 1 AS h
  FROM (SELECT frame_id, width, g,
               list_transform(list_filter(range(len(g)), lambda i: g[i + 1] > 64), lambda i: i % width) AS xs,
               list_transform(list_filter(range(len(g)), lambda i: g[i + 1] > 64), lambda i: i // width) AS ys
        FROM {_GRAY} WHERE g IS NOT NULL)
  WHERE len(xs) > 0)"""

_SMILES = f"""(
  SELECT frame_id, x AS fx, y AS fy, w AS fw, h AS fh,
         list_min(sx) AS x, list_min(sy) AS y, list_max(sx) - list_min(sx) + 1 AS w,
         list_max(sy) - list_min(sy) + 1 AS h
  FROM (SELECT *,
          list_transform(list_filter(range(len(g)), lambda i:
            g[i + 1] > 200 AND i % width BETWEEN x AND x + w - 1 AND i // width BETWEEN y AND y + h - 1),
            lambda i: i % width - x) AS sx,
          list_transform(list_filter(range(len(g)), lambda i:
            g[i + 1] > 200 AND i % width BETWEEN x AND x + w - 1 AND i // width BETWEEN y AND y + h - 1),
            lambda i: i // width - y) AS sy
        FROM {_FACES})
  WHERE len(sx) > 0)"""

DETECT_FACES_SQL = f"""
SELECT frame_id, frame_id AS region_id, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
       CAST(w AS INTEGER) AS w, CAST(h AS INTEGER) AS h
FROM {_FACES}
"""

DETECT_SMILES_SQL = f"""
SELECT frame_id, frame_id AS region_id, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
       CAST(w AS INTEGER) AS w, CAST(h AS INTEGER) AS h
FROM {_SMILES}
"""

FACE_SMILE_LABELS_SQL = f"""
SELECT f.frame_id, f.frame_id AS region_id, CAST(f.x AS INTEGER) AS x, CAST(f.y AS INTEGER) AS y,
       CAST(f.w AS INTEGER) AS w, CAST(f.h AS INTEGER) AS h,
       CASE WHEN s.frame_id IS NULL THEN 'Not Smiling' ELSE 'Smiling :)' END AS label,
       CAST(CASE WHEN s.frame_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS n_smiles,
       CAST(f.x + s.x AS INTEGER) AS sx, CAST(f.y + s.y AS INTEGER) AS sy,
       CAST(s.w AS INTEGER) AS sw, CAST(s.h AS INTEGER) AS sh
FROM {_FACES} f LEFT JOIN {_SMILES} s USING (frame_id)
"""
