"""Texts as arrays of code points, for models that numpy can run over many
characters at once, and sums of arrays over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE = 1 << 20
SLICES = 64


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut before a space where there is one."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            end = max(text.rfind(" ", start + 1, end), 0) or end
        yield text[start:end]
        start = end


def groups(texts: list[str | None], most: int = PIECE) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one batch, or pieces of long ones, joined by line ends up to
    about ``most`` characters, with the row of each one's characters."""
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or "", most):
            if held and size + len(piece) > most:
                yield "\n".join(held), np.repeat(rows, [len(h) + 1 for h in held])[:-1]
                held, rows, size = [], [], 0
            held.append(piece)
            rows.append(row)
            size += len(piece)
    if held:
        yield "\n".join(held), np.repeat(rows, [len(h) + 1 for h in held])[:-1]


_SLICES = "slice int, bucket int, planes binary"


def _slice(number: int, values: np.ndarray) -> pa.RecordBatch:
    # bytes of equal weight side by side compress well
    planes = values.astype("<f4").view("u1").reshape(-1, 4).T.tobytes()
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([TaskContext.get().partitionId() // 256], pa.int32()),
                                       pa.array([planes], pa.binary())], names=["slice", "bucket", "planes"])


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, "u1").reshape(4, -1).T.copy().view("<f4").ravel()


def summed(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of one array of fixed ``size`` from each partition.

    The arrays are cut into slices that the executors add up in two rounds, first
    those of up to 256 partitions, so that no task adds up very many.  The driver
    receives one array."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(np.array_split(partial(batches), SLICES)):
            if part.any():
                yield _slice(i, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for i, planes in zip(batch.column("slice").to_pylist(), batch.column("planes").to_pylist(), strict=True):
                sums[i] = sums[i] + _values(planes) if i in sums else _values(planes).astype("f8")
        for i, values in sums.items():
            yield _slice(i, values)

    parts = df.mapInArrow(cut, _SLICES)
    for keys in ("slice", "bucket"), ("slice",):
        parts = parts.repartition(*keys).mapInArrow(add, _SLICES)
    total, starts = np.zeros(size, "f4"), _starts(size)
    for row in parts.select("slice", "planes").collect():
        part = _values(row["planes"])
        total[starts[row["slice"]]:starts[row["slice"]] + len(part)] = part
    return total


def _starts(size: int) -> np.ndarray:
    """Where numpy's array_split cuts an array of ``size`` into slices."""
    each, longer = divmod(size, SLICES)
    return np.cumsum([0, *[each + 1] * longer, *[each] * (SLICES - longer)])
