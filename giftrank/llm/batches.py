"""Arrow batches of texts, cut so that a Python worker's memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4 << 20


def text_runs(batches: Iterator[pa.RecordBatch], column: int = 1, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs holding about ``limit`` bytes of the text column.

    A longer text makes a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy()
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()
