"""Counting a text's tokens with a compiled transducer.

A tokenizer is compiled into a deterministic transducer whose arcs are labelled
with runs (white space and what follows it) and annotated with the number of
tokens they emit; the library compiles an arc when its run is first seen.  A run
ends where no token can cross, so every arc leads back to the boundary state and
counting is a walk along the arcs.

Long texts are walked in chunks.  A chunk cut at any place is a state map: the
run it may be completing, the tokens in its middle, and the run it leaves open.
Maps compose associatively, so a scan over pairs of neighbours gives the text's
count, whatever the cuts.

Null and empty texts have no tokens.  Special strings inside a text count as the
library counts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.runs import RunMemo, split_runs, task_tokenizer

CHUNK = 1 << 20


class Transducer:
    """Token counts of a byte-level tokenizer given as JSON text."""

    def __init__(self, tokenizer: str):
        model = task_tokenizer(tokenizer)
        self.arcs = RunMemo(lambda runs: [len(e).to_bytes(4, "little") for e in
                                          model.encode_batch_fast(runs, add_special_tokens=False)])

    def walk(self, texts: list[str]) -> list[int]:
        return [int(np.frombuffer(emitted, "<i4").sum(dtype="i8")) for emitted in self.arcs.of_texts(texts)]

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(run completed, tokens in the middle, run left open); the middle is
        None if the chunk holds no boundary."""
        runs = split_runs(chunk)
        if len(runs) < 2:
            return chunk, None, ""
        first, last = len(runs[0]), len(chunk) - len(runs[-1])
        return runs[0], self.walk([chunk[first:last]])[0], runs[-1]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.walk([a[2] + b[0]])[0] + b[1], b[2]

    def count(self, text: str, chunk: int = CHUNK) -> int:
        maps = [self.state_map(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum(self.walk([maps[0][0], maps[0][2]])) + (maps[0][1] or 0) if maps else 0


@lru_cache(maxsize=2)
def compiled(tokenizer: str) -> Transducer:
    return Transducer(tokenizer)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether the count is over ``limit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            short = iter(transducer.walk([t for t in texts if len(t) <= CHUNK]))
            counts = [next(short) if len(t) <= CHUNK else transducer.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
