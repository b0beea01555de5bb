"""Bit arrays of a fixed size that tell most values outside a set from those inside."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has two to this power bits, however large the set is.
FILTER_BITS = 26


def _filter_cells(hashes: DataFrame) -> DataFrame:
    """The filter of a column of 64-bit hashes, 64 ``bits`` to a ``cell``, without empty cells."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    return (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.bit_or(bit).alias("bits")))


def keep_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, for rows too wide to shuffle all of them.

    Most others are dropped where they are read, by a filter whose size doesn't grow with the ids.  What is left meets
    the ids in a hash join, which needn't sort the rows.
    """
    key = "xxhash64(cast(id AS string))"  # the same for whole numbers of any width
    cells = F.broadcast(_filter_cells(ids.select(F.expr(key))))
    here = f"shiftrightunsigned({key}, {64 - FILTER_BITS})"
    known = F.expr(f"cell = shiftright({here}, 6) AND getbit(bits, cast({here} & 63 AS int)) = 1")
    return rows.join(cells, known, "left_semi").join(ids.hint("shuffle_hash"), "id", "left_semi")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter of a column of 64-bit hashes.  Spark sets the bits; the driver gets 8 MB of them at most."""
    cells = _filter_cells(hashes).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


def may_contain(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the hashes (unsigned) that may be in the filter's set; no hash of the set is missed."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
