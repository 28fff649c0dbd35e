"""Short record batches, so that what a task makes of its input at one time stays small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_AT_ONCE = 500


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, at most ``rows`` in a batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
