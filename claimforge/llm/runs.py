"""Splitting texts into runs that a pre-tokenizer never joins, with a memo of
what each run encodes to.

The split patterns of the supported tokenizers never match across the place
where white space follows something else.  A text cut at exactly these places
can therefore be encoded run by run, and since runs repeat (they are words
with the space before them), most of them are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Unicode's White_Space characters.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                              0x202F, 0x205F, 0x3000]))
split_runs = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall


def task_tokenizer(tokenizer: str) -> Tokenizer:
    """The tokenizer of a JSON text for use inside a task: whole texts, and no
    threads of its own, as Spark's tasks already take every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    return model


class RunMemo:
    """Packed int32 ids (or one int32 count) of each run seen so far.

    ``encode_many`` takes a list of runs and returns the packed values of each.
    The memo starts anew beyond ``limit`` runs (some 200 MB for a million), so memory stays bounded."""

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 1_000_000,
                 split: Callable[[str], list[str]] = split_runs):
        self.encode_many, self.limit, self.split, self.known = encode_many, limit, split, {}

    def forget(self) -> None:
        self.known = {}

    def of_texts(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of every text of one batch, null read as empty.

        Texts are taken in groups of about a million characters, so that new
        runs are encoded many at a time and little is held at once."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > 1_000_000:
                out += self._group(group)
                group, size = [], 0
        return out + self._group(group)

    def of_runs(self, runs: list[str]) -> list[bytes]:
        """The packed ids of every run."""
        return list(map(self._knowing(runs).__getitem__, runs))

    def _group(self, texts: list[str]) -> list[bytes]:
        runs = [self.split(text) for text in texts]
        known = self._knowing(chain.from_iterable(runs))
        return [b"".join(map(known.__getitem__, own)) for own in runs]

    def _knowing(self, runs: Iterable[str]) -> dict[str, bytes]:
        """The memo with all of ``runs`` in it."""
        if len(self.known) > self.limit:
            self.known = {}
        new = list(set(runs).difference(self.known))
        self.known.update(zip(new, self.encode_many(new), strict=True))
        return self.known


def int_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow array<int> column from packed int32 values."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends.astype("int32")), values)
