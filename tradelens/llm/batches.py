"""Arrow batches in smaller pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from tradelens.llm.kept import release

ROWS_AT_ONCE = 500


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, where a step takes several times the room of its texts."""
    release()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
