"""Texts of Arrow batches as byte blocks of bounded size, for numpy passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


class Block(NamedTuple):
    """Some rows of a batch: their UTF-8 bytes end to end; row i is data[starts[i]:starts[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray

    def texts(self) -> list[bytes]:
        whole, at = self.data.tobytes(), self.starts.tolist()
        return [whole[a:b] for a, b in zip(at, at[1:])]


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts batches into blocks of at most ``limit`` text bytes, or a single longer text; null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        _, ends, data = texts.buffers()
        at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield Block(batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first])
            first = last


def pair_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An identifier (uint64) of each pair of identifiers."""
    x = (a ^ (b >> np.uint64(29)) ^ (b << np.uint64(35))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def run_ids(values: np.ndarray, length: int) -> np.ndarray:
    """An identifier (uint64) of the ``length`` values that start at each position, as far as there are so many.

    Those of 2n values are made of those of n values, at the start and n further on.
    """
    size, ids = 1, (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    while size < length:
        step = min(size, length - size)
        ids = pair_ids(ids[: max(0, len(ids) - step)], ids[step:])
        size += step
    return ids


def with_columns(rows: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``rows`` without their text, followed by new columns."""
    rest = [c for c in rows.schema.names if c != "text"]
    return pa.RecordBatch.from_arrays([rows.column(c) for c in rest] + list(columns.values()), rest + list(columns))
