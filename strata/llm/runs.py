"""Runs of equal keys in sorted batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with the same integer ``key``, from batches sorted by it, one table per run of two rows or more.

    Keeps no more than one batch and one unfinished run in memory.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield from _long_enough(held)
            held = []
        if len(cuts) > 2:
            yield from _long_enough([*held, batch.slice(0, cuts[1])])
            held = []
            for i in np.flatnonzero(np.diff(cuts) > 1):
                if 0 < i < len(cuts) - 2:
                    yield pa.Table.from_batches([batch.slice(cuts[i], cuts[i + 1] - cuts[i])])
        held.append(batch.slice(cuts[-2]))
    yield from _long_enough(held)


def _long_enough(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)
