"""Streaming lockout detection: a custom stateful operator per user.

The state of a user is only what the rule needs — the failed-login times
inside the trailing window and the attempt count of the previous failed
login — so it stays bounded no matter how long the stream runs, and it is
dropped by an event-time timeout once the watermark has passed the window
of the user's last failure.  Within a micro-batch a user's rows are
processed in (created_at, id) order; across micro-batches the stream's
arrival order is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimforge.streaming.common import (BatchSink, event_time, read_sink, read_stream, run_available_now,
                                         stream_dirs)

LOCKOUT_SCHEMA = "user_id string, locked_at timestamp_ntz, attempts long, locked_until timestamp_ntz"
STATE_SCHEMA = "times array<timestamp_ntz>, prev_attempts long"


def _lockout_fn(attempts: int, minutes: int):
    span = dt.timedelta(minutes=minutes)
    width = np.timedelta64(span)

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        if state.hasTimedOut:
            state.remove()
            return
        earlier, prev = np.array([], "M8[us]"), None
        if state.exists:
            saved, prev = state.get
            earlier = np.sort(np.array(saved or [], "M8[us]"))
        rows = pd.concat(list(pdfs)).sort_values(["created_at", "id"], kind="mergesort")
        times = rows["created_at"].to_numpy("M8[us]")
        # failures up to each one, less those that have left its window
        counts = np.arange(1, len(times) + 1) - np.searchsorted(times, times - width, "right")
        counts += np.searchsorted(earlier, times, "right") - np.searchsorted(earlier, times - width, "right")
        before = np.concatenate([[0 if prev is None else prev], counts[:-1]])
        out = [(user, t, n, t + span) for t, n in ((times[i].item(), int(counts[i]))
                                                   for i in np.flatnonzero((counts >= attempts) & (before < attempts)))]
        held = np.concatenate([earlier, times])
        held = held[held > times[-1] - width]
        state.update((held.tolist(), int(counts[-1])))
        due = int((held.max().item() + span - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs()) + 1)
        yield pd.DataFrame(out, columns=["user_id", "locked_at", "attempts", "locked_until"])

    return fn


def stream_login_lockout(spark: SparkSession, base: str, attempts: int = 5, minutes: int = 30,
                         watermark: str = "1 hour", out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Emit the moments when a user reaches ``attempts`` failed logins
    within ``minutes`` (the start of each lockout), continuously."""
    out, ck = stream_dirs(spark, "stream_login_lockout", out_dir)
    s = read_stream(spark, base, "audit_logs", max_files).filter(F.col("action_type") == "LOGIN_FAILED")
    s = s.withColumn("_et", event_time("created_at")).withWatermark("_et", watermark) \
        .dropDuplicatesWithinWatermark(["id"]).select("user_id", "id", "created_at", "_et")
    locked = s.groupBy("user_id").applyInPandasWithState(
        _lockout_fn(attempts, minutes), LOCKOUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    run_available_now(locked, BatchSink(out), ck, output_mode="append")
    got = read_sink(spark, out)
    if got is None:
        return spark.createDataFrame([], LOCKOUT_SCHEMA)
    return got.select("user_id", "locked_at", "attempts", "locked_until")
