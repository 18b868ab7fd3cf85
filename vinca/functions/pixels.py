"""Pixel conversions on binary image columns, vectorised with numpy inside
Arrow batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed-point BT.601 weights for blue, green and red, with 14 fractional bits
# and half a unit added for rounding: grey = (1868 B + 9617 G + 4899 R + 8192) >> 14.
GRAY_WEIGHTS_BGR = (1868, 9617, 4899)
GRAY_SHIFT = 14


def bgr_to_gray(data: bytes | None, height: int, width: int) -> np.ndarray | None:
    """A ``height x width`` uint8 grey image from row-major BGR bytes, or None
    when the bytes are missing or not exactly ``height * width * 3`` long."""
    if data is None or height is None or width is None or len(data) != height * width * 3:
        return None
    px = np.frombuffer(data, dtype=np.uint8).reshape(height * width, 3).astype(np.uint32)
    b, g, r = GRAY_WEIGHTS_BGR
    gray = (px[:, 0] * b + px[:, 1] * g + px[:, 2] * r + (1 << (GRAY_SHIFT - 1))) >> GRAY_SHIFT
    return gray.astype(np.uint8).reshape(height, width)


@F.pandas_udf(T.BinaryType())
def gray_bytes(data: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    """Grey bytes per frame, NULL where the colour bytes are unusable."""
    out = []
    for d, h, w in zip(data, height, width):
        g = bgr_to_gray(d, int(h), int(w)) if d is not None and pd.notna(h) and pd.notna(w) else None
        out.append(None if g is None else g.tobytes())
    return pd.Series(out, dtype=object)
