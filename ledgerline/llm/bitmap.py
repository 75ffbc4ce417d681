"""A bitmap of hashes with a size that does not depend on the data, to broadcast as a filter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading bits of a hash that choose its place; the bitmap has 2**27 bits, or 16 MB.
BITS = 27


def hash_bitmap(hashes: DataFrame, hash_col: str) -> bytes:
    """Mark the place of every 64-bit hash in ``hash_col``."""
    slot = f"shiftrightunsigned({hash_col}, {64 - BITS})"
    words = hashes.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST({slot} & 63 AS INT))")).alias("bits")
    )
    out = np.zeros(1 << BITS - 6, "<i8")
    for row in words.toLocalIterator():
        out[row["at"]] = row["bits"]
    return out.tobytes()


def in_bitmap(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the bitmap."""
    slots = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (np.frombuffer(bitmap, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
