"""Bounded groups of rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def blocks_of(batches: Iterator[pa.RecordBatch], key: str = "block") -> Iterator[pa.Table]:
    """One table per run of equal ``key`` values, from batches sorted by it.

    Far cheaper than a grouped Python call where groups are many and small.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if rest and rest[-1][key][-1].as_py() != values[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*rest, batch.slice(start, cut - start)])
            rest, start = [], cut
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that no run of equal values is split."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if last or (rest and rest[-1][key][-1].as_py() != values[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)
