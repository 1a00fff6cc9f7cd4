"""Per-key timelines that stay parallel when one key is hot.

Activity tables (audit rows, requests) can have a key — a shared service
account, one client address — holding a large share of all rows.  A window
partitioned by that key alone would put all of its rows in one task.  The
helpers here partition by (key, time bucket) instead:

* trailing counts copy each row into the next bucket as a "halo" row, so a
  window of span <= bucket width never needs rows from further back;
* previous-row and running-max lookups work inside the bucket and carry the
  value across buckets through a per-(key, bucket) summary, whose windows
  see one row per bucket instead of one row per event;
* frames of a number of rows work inside blocks of consecutive rows, which
  also hold copies of the neighbouring rows their frames reach;
* sums over long spans of time are running totals that a row enters at its
  time and leaves a span later, so no row looks back over its whole span.

A null key is a key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOUR_US = 3600 * 1_000_000
DAY_US = 24 * HOUR_US
BLOCK_ROWS = 50_000


def epoch_us(c: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(c) if isinstance(c, str) else c)


def with_time(df: DataFrame, ts: str, bucket_us: int) -> DataFrame:
    return df.withColumn("_us", epoch_us(ts)).withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)))


def _with_carry(df: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with what ``carry`` holds for each row's keys and bucket."""
    names = [*keys, "_b"]
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in names]
    return df.join(carry.withColumnsRenamed({k: f"_of_{k}" for k in names}), same, "left").drop(*[f"_of_{k}" for k in names])


def _earlier_buckets(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)


def trailing_count(df: DataFrame, keys: list[str], span_us: int, bucket_us: int, name: str,
                   weight: Column | None = None) -> DataFrame:
    """Adds ``name`` = number of rows (or sum of ``weight``) of the same keys
    with time in (t - span, t].  ``df`` must carry ``_us``, ``_b`` and a
    unique ``_rid``; requires span <= bucket width."""
    assert span_us <= bucket_us
    wcol = F.lit(1) if weight is None else weight
    base = df.withColumn("_w", wcol.cast("long"))
    own = base.select(*keys, "_us", "_b", "_w", "_rid", F.lit(True).alias("_own"))
    halo = base.select(*keys, "_us", (F.col("_b") + 1).alias("_b"), "_w", "_rid", F.lit(False).alias("_own"))
    both = own.unionByName(halo)
    w = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(-(span_us - 1), 0)
    cnt = both.select("_rid", "_own", F.sum("_w").over(w).alias(name)).filter("_own").drop("_own")
    return df.join(cnt, "_rid")


def previous_value(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name`` = ``value`` on the previous row of the same keys in
    (_us, _rid) order (null for the first).  ``df`` needs ``_us``, ``_b``,
    ``_rid``."""
    w = Window.partitionBy(*keys, "_b").orderBy("_us", "_rid")
    x = df.withColumn("_pos", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    last = x.groupBy(*keys, "_b").agg(F.max_by(value, F.struct("_us", "_rid")).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*keys, "_b", F.lag("_last").over(wb).alias("_carry"))
    j = _with_carry(x, carry, keys)
    return j.withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))) \
            .drop("_pos", "_lag", "_carry")


def running_max(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name`` = max of ``value`` over the rows of the same keys up to
    and including this one in (_us, _rid) order."""
    w = Window.partitionBy(*keys, "_b").orderBy("_us", "_rid").rowsBetween(Window.unboundedPreceding, 0)
    x = df.withColumn("_in", F.max(value).over(w))
    per = x.groupBy(*keys, "_b").agg(F.max(value).alias("_bm"))
    carry = per.select(*keys, "_b", F.max("_bm").over(_earlier_buckets(keys)).alias("_before"))
    j = _with_carry(x, carry, keys)
    return j.withColumn(name, F.greatest("_in", "_before")).drop("_in", "_before")


def row_blocks(df: DataFrame, keys: list[str], before: int = 0, after: int = 0,
               size: int = BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Rows cut into blocks of ``size`` consecutive rows of the same keys, in
    (_us, _rid) order, and the window over a block.

    A frame of up to ``before`` rows back and ``after`` rows ahead is complete for
    the rows marked ``_own``; the others are copies for their neighbours' frames,
    to be dropped after the window.  ``df`` needs ``_us``, ``_b``, ``_rid``."""
    assert max(before, after) <= size
    sizes = df.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(*keys, "_b", F.coalesce(F.sum("_n").over(_earlier_buckets(keys)), F.lit(0)).alias("_start"))
    in_bucket = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_us", "_rid"))
    x = _with_carry(df.withColumn("_at", in_bucket), starts, keys).withColumn("_at", F.col("_start") + F.col("_at") - 1)
    block, place = F.floor(F.col("_at") / size), F.col("_at") % size

    def copy(number: Column, own: bool) -> Column:
        return F.struct(number.alias("_block"), F.lit(own).alias("_own"))

    copies = F.array_compact(F.array(copy(block, True), F.when(place >= size - before, copy(block + 1, False)),
                                     F.when(place < after, copy(block - 1, False))))
    return x.drop("_start").select("*", F.inline(copies)), Window.partitionBy(*keys, "_block").orderBy("_at")


def time_frames(df: DataFrame, keys: list[str], sums: dict[str, tuple[Column, int]],
                lags: dict[str, tuple[Column, int]] | None = None, bucket_us: int = DAY_US) -> DataFrame:
    """Adds for each name in ``sums``, given as (value, span), the sum of the value
    over the rows of the same keys in (t - span, t]; and for each name in ``lags``,
    given as (value, delay), the last known value at least ``delay`` before t.

    Values to sum should be of an exact type, as they are subtracted again.  Sums of
    nothing are null or 0.  ``df`` needs ``_us`` and ``_rid``."""
    lags = lags or {}
    latest = {n: F.when(v.isNotNull(), F.struct("_us", "_rid", v.alias("_v"))) for n, (v, _) in lags.items()}
    values = {n: v for n, (v, _) in sums.items()} | latest

    def change(delay: int, own: bool, given: dict[str, Column]) -> Column:
        return F.struct((F.col("_us") + delay).alias("_when"), F.lit(own).alias("_own"),
                        *[given.get(n, F.when(F.lit(False), v)).alias(n) for n, v in values.items()])

    changes = [change(0, True, {n: v for n, (v, _) in sums.items()})]
    for span in sorted({span for _, span in sums.values()}):
        changes.append(change(span, False, {n: -v for n, (v, of) in sums.items() if of == span}))
    changes += [change(delay, False, {n: latest[n]}) for n, (_, delay) in lags.items()]
    x = df.select("*", F.inline(F.array(*changes))).drop("_us").withColumnRenamed("_when", "_us")
    x = x.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)))

    total = {n: F.sum for n in sums} | {n: F.max for n in lags}
    per = x.groupBy(*keys, "_b").agg(*[f(n).alias(n) for n, f in total.items()])
    carry = per.select(*keys, "_b", *[f(n).over(_earlier_buckets(keys)).alias(f"_before_{n}") for n, f in total.items()])
    upto = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    x = _with_carry(x.withColumns({n: f(n).over(upto) for n, f in total.items()}).filter("_own"), carry, keys)
    known = {n: F.coalesce(F.col(n) + F.col(f"_before_{n}"), F.col(n), F.col(f"_before_{n}")) for n in sums}
    known |= {n: F.greatest(n, f"_before_{n}")["_v"] for n in lags}
    return x.withColumns(known).drop("_own", "_b", *[f"_before_{n}" for n in total])
