"""Groups of rows in a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def equal_rows(batches: Iterator[pa.RecordBatch], *names: str, rows: int = 1) -> Iterator[pa.Table]:
    """Rows that follow each other and have equal integers in the columns ``names``, together; several such runs up to ``rows`` rows."""
    held, n, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(name).to_numpy() for name in names])
        starts = np.append(0, np.flatnonzero((np.diff(values) != 0).any(axis=0)) + 1)
        begin = 0
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            if n >= rows and (start or (values[:, 0] != last).any()):
                yield pa.Table.from_batches([*held, batch.slice(begin, start - begin)])
                held, n, begin = [], 0, start
            n += end - start
        held.append(batch.slice(begin))
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)
