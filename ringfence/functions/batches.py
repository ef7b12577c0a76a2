"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slice_by_bytes[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int
) -> Iterator[Rows]:
    """``rows`` in order, as views of at most ``max_bytes`` each. A row that is larger comes alone."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
    else:
        yield from slice_by_bytes(rows[: len(rows) // 2], max_bytes)
        yield from slice_by_bytes(rows[len(rows) // 2 :], max_bytes)
