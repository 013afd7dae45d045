"""A bounded-size Bloom filter over the 64-bit keys of an arbitrarily large DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from dropmill.llm.frames import map_groups
from dropmill.llm.words import as_numpy

_BITS_PER_KEY = 64
_MAX_BITS = 1 << 27
# Cells are collected to the driver as dense pages, so the collected data is no larger than the filter itself.
_PAGE_CELLS = 1 << 17
# Offsets of the key bits that select the bit positions within a cell, and of those that select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets a few bits of one 64-bit cell.

    There are no false negatives, but the false positive rate grows as it fills, so use it only as a pre-filter.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame, which is scanned twice."""
        n_cells = min(
            _MAX_BITS // 64, 1 << (keys_df.count() * _BITS_PER_KEY // 64).bit_length()
        )
        cells_per_page = min(n_cells, _PAGE_CELLS)

        def build_page(page: pa.Table) -> list:
            cells = np.zeros(cells_per_page, "<i8")
            cells[as_numpy(page["cell"]) % cells_per_page] = as_numpy(page["bits"])
            return [as_numpy(page["page"][:1]), [cells.tobytes()]]

        grouped = keys_df.toDF("key").groupBy(
            shiftright("key", _CELL_SHIFT).bitwiseAND(n_cells - 1).alias("cell")
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cells_df = grouped.agg(expr(f"bit_or({bitmask_sql})").alias("bits")).withColumn(
            "page", expr(f"cell DIV {cells_per_page}")
        )
        pages = np.zeros((n_cells // cells_per_page, cells_per_page), np.uint64)
        for page, cells in map_groups(
            cells_df, ["page"], build_page, "page bigint, cells binary", len(pages)
        ).collect():
            pages[page] = np.frombuffer(cells, "<u8")
        return cls(pages.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[(keys.view(np.int64) >> _CELL_SHIFT) & (len(self.cells) - 1)]
        might_contain = np.ones_like(cells)
        for shift in _BIT_SHIFTS:
            might_contain &= cells >> ((keys >> np.uint64(shift)) & np.uint64(63))
        return might_contain.astype(bool)
