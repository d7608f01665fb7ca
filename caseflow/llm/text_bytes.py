"""Texts of an Arrow column as one run of bytes, for whole-array work in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, raw): text i is raw[bounds[i]:bounds[i + 1]] in UTF-8; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, ends, values = texts.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(values or b"", np.uint8)[bounds[0]:bounds[-1]]
    return bounds - bounds[0], raw
