"""Effective-dated RVU resolution (point-in-time lookups on the fee schedule)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.operators.dedup import latest_per_key
from claimforge.sources.tables import small


def rvu_in_force(rvu: DataFrame, as_of) -> DataFrame:
    """One row per procedure code: among rows not ended before ``as_of``
    (``end_date`` null or >= as_of), the one with the latest effective date
    (ties: larger total_rvu).  The result is bounded by the number of codes
    in the fee schedule, so it is safe to broadcast."""
    as_of = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    live = rvu.filter(F.col("end_date").isNull() | (F.col("end_date") >= as_of))
    return latest_per_key(live, ["procedure_code"], ["effective_date", "total_rvu"])


def total_rvu_or_parts(prefix: str = "") -> Column:
    """The row's total RVU, or the sum of its three parts when the total is null."""
    p = prefix
    parts = (F.col(f"{p}work_rvu") + F.col(f"{p}practice_expense_rvu")
             + F.col(f"{p}malpractice_rvu"))
    return F.coalesce(F.col(f"{p}total_rvu"), parts).cast("decimal(8,4)")


def rvu_on_service_date(lines: DataFrame, rvu: DataFrame) -> DataFrame:
    """Match each line to the RVU row of its exact code whose
    [effective_date, end_date] covers the line's service date (null end
    open), latest effective date when several do; null fields in gaps.

    The fee schedule is folded into one small row per code holding all of
    the code's dated versions; lines take it by a broadcast equi-join on the
    code and pick the covering version inside the row.  No shuffle of the
    line table is needed and no line is paired with another line.
    """
    versions = (rvu.groupBy("procedure_code")
                .agg(F.collect_list(F.struct(
                    F.col("effective_date").alias("eff"), F.col("total_rvu").alias("total"),
                    F.col("work_rvu").alias("work"), F.col("end_date").alias("end"))).alias("_v"))
                .withColumnRenamed("procedure_code", "_code"))
    j = lines.join(small(versions), lines.procedure_code == versions._code, "left")
    covering = F.filter(F.coalesce(F.col("_v"), F.array()), lambda v: (v.eff <= F.col("service_date"))
                        & (v.end.isNull() | (F.col("service_date") <= v.end)))
    best = F.array_max(F.transform(covering, lambda v: F.struct(v.eff.alias("eff"), v.total.alias("total"),
                                                                 v.work.alias("work"))))
    return j.select("procedure_code", F.col("service_date").alias("on_date"),
                    best.eff.alias("effective_date"), best.work.alias("work_rvu"),
                    best.total.alias("total_rvu"))


def covering_version(facts: DataFrame, versions: DataFrame, keys: list[str], on_date,
                     fields: list[str], eff: str = "effective_date", end: str = "end_date",
                     prefix: str = "v_") -> DataFrame:
    """Point-in-time lookup on a small effective-dated dimension.

    For each fact row, among the dimension rows with equal ``keys`` whose
    [eff, end] covers ``on_date`` (null end open), take the one with the
    latest ``eff``; its ``fields`` are added as ``prefix + field`` (null when
    none covers).  The dimension is folded to one row per key holding all of
    its versions and joined by broadcast, so facts are not shuffled.
    """
    on = F.col(on_date) if isinstance(on_date, str) else on_date
    packed = versions.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.collect_list(F.struct(F.col(eff).alias("eff"), F.col(end).alias("end"),
                                *[F.col(f).alias(f) for f in fields])).alias("_vers"))
    cond = None
    for k in keys:
        c = facts[k] == packed[f"_k_{k}"]
        cond = c if cond is None else cond & c
    j = facts.join(small(packed), cond, "left")
    cov = F.filter(F.coalesce(F.col("_vers"), F.array()),
                   lambda v: (v.eff <= on) & (v.end.isNull() | (on <= v.end)))
    best = F.array_max(cov)
    out = j.select(*[facts[c] for c in facts.columns],
                   *[best[f].alias(prefix + f) for f in fields],
                   best["eff"].alias(prefix + eff))
    return out
