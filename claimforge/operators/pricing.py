"""RVU pricing of claim lines.

Three pricing modes are supported:

* fast  — total RVU x units x a fixed conversion factor (38.87), unknown
          codes priced at 0.1 RVU; used by the claims job.
* full  — each RVU component x modifier factor x facility GPCI x units,
          summed, times a payer-dependent conversion factor.
* table — total RVU x units x the fee-schedule row's own conversion factor.

All arithmetic is exact decimal; rounding is half-up and happens once, at
the precision the result is stored with.  The fee schedule in force is one
row per code and joins by broadcast (behind a row-count check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.operators.rvu import rvu_in_force, total_rvu_or_parts
from claimforge.sources.tables import small

# Fixed conversion factor of the fast pricing stage (dollars per RVU).
FAST_CONVERSION_FACTOR = "38.87"
# RVU charged for a line whose code has no fee-schedule row.
DEFAULT_RVU = "0.1000"

# Modifier payment factors: professional component, technical component,
# bilateral, multiple procedures, reduced, discontinued, increased service,
# related/unrelated procedure in post-op period, assistant surgeons.
MODIFIER_FACTORS = {
    "26": "0.26", "TC": "0.74", "50": "1.5", "51": "0.5", "52": "0.5", "53": "0",
    "22": "1.25", "78": "0.7", "79": "1", "80": "0.16", "81": "0.16", "82": "0.16",
    "AS": "0.16",
}

# Conversion factors by payer: Medicare (and Medicare Advantage) base rate;
# Medicaid pays 85 % of it; every other payer 110 %.
MEDICARE_CF = "36.04"
MEDICAID_CF = "30.634"
OTHER_CF = "39.644"

def modifier_factor(mods) -> Column:
    """Product of the payment factors of every modifier occurrence (unknown: 1)."""
    mods = F.col(mods) if isinstance(mods, str) else mods
    m = F.create_map(*[x for k, v in MODIFIER_FACTORS.items()
                       for x in (F.lit(k), F.lit(v).cast("decimal(6,4)"))])
    one = F.lit("1").cast("decimal(12,8)")
    return F.aggregate(
        F.coalesce(mods, F.array().cast("array<string>")), one,
        lambda acc, x: (acc * F.coalesce(F.element_at(m, x), F.lit("1").cast("decimal(6,4)")))
        .cast("decimal(12,8)"))


def payer_conversion_factor(insurance_type) -> Column:
    t = F.upper(F.trim(F.col(insurance_type) if isinstance(insurance_type, str) else insurance_type))
    return (F.when(t.isin("MEDICARE", "MEDICARE_ADVANTAGE"), F.lit(MEDICARE_CF))
            .when(t == "MEDICAID", F.lit(MEDICAID_CF))
            .otherwise(F.lit(OTHER_CF))).cast("decimal(8,3)")


def fee_schedule(rvu: DataFrame, as_of) -> DataFrame:
    """The fee-schedule rows in force at ``as_of``, one per code, ready to
    broadcast: code, the three parts, effective total, own conversion factor,
    description and category."""
    live = rvu_in_force(rvu, as_of)
    return small(live.select(
        F.col("procedure_code").alias("_code"),
        F.col("work_rvu").alias("_work"), F.col("practice_expense_rvu").alias("_pe"),
        F.col("malpractice_rvu").alias("_mp"), total_rvu_or_parts().alias("_total"),
        F.col("total_rvu").alias("_raw_total"),
        F.col("conversion_factor").alias("_cf"), F.col("description").alias("_description"),
        F.col("category").alias("_category")))


def with_fee_schedule(lines: DataFrame, rvu: DataFrame, as_of, how: str = "left") -> DataFrame:
    fs = fee_schedule(rvu, as_of)
    out = lines.join(fs, lines.procedure_code == fs._code, how)
    return out


def price_fast(lines: DataFrame, rvu: DataFrame, as_of) -> DataFrame:
    """Adds ``rvu_total`` (per unit), ``line_reimbursement`` (rounded to
    cents) and ``line_amount_exact`` (unrounded) to each line."""
    j = with_fee_schedule(lines, rvu, as_of)
    rvu_total = F.coalesce(F.col("_total"), F.lit(DEFAULT_RVU).cast("decimal(8,4)")).cast("decimal(8,4)")
    units = F.coalesce(F.col("units"), F.lit(1))
    exact = (rvu_total * units.cast("decimal(10,0)") * F.lit(FAST_CONVERSION_FACTOR).cast("decimal(4,2)")).cast("decimal(24,6)")
    keep = [c for c in lines.columns]
    return j.select(*keep, rvu_total.alias("rvu_total"),
                    F.round(exact, 2).cast("decimal(12,2)").alias("line_reimbursement"),
                    exact.alias("line_amount_exact"))


def price_full(lines: DataFrame, rvu: DataFrame, facilities: DataFrame, as_of,
               insurance_col: str = "insurance_type", facility_col: str = "facility_id") -> DataFrame:
    """Adds work/pe/mp/total RVU, conversion factor and reimbursement.

    ``lines`` must carry the payer (``insurance_col``) and facility
    (``facility_col``) of their claim.  Lines without a fee-schedule row in
    force are priced 0.
    """
    gpci = small(facilities.select(
        F.col("facility_id").alias("_fac"),
        F.coalesce("work_gpci", F.lit("1.000").cast("decimal(5,3)")).alias("_gw"),
        F.coalesce("pe_gpci", F.lit("1.000").cast("decimal(5,3)")).alias("_gp"),
        F.coalesce("mp_gpci", F.lit("1.000").cast("decimal(5,3)")).alias("_gm")))
    j = with_fee_schedule(lines, rvu, as_of)
    j = j.join(gpci, j[facility_col] == gpci._fac, "left")
    one = F.lit("1.000").cast("decimal(5,3)")
    factor = modifier_factor("modifier_codes")
    units = F.coalesce(F.col("units"), F.lit(1)).cast("decimal(10,0)")
    zero = F.lit("0").cast("decimal(8,4)")

    # Natural precisions keep every product exact within 38 digits:
    # (8,4) x (12,8) x (5,3) x (10,0) -> (38,15).
    def comp(part: str, g: str) -> Column:
        base = F.coalesce(F.col(part), zero)
        return base * factor * F.coalesce(F.col(g), one) * units

    w, p, m = comp("_work", "_gw"), comp("_pe", "_gp"), comp("_mp", "_gm")
    total = w + p + m
    cf = payer_conversion_factor(insurance_col)
    keep = [c for c in lines.columns]
    return j.select(
        *keep,
        F.round(w, 4).cast("decimal(18,4)").alias("work_rvu"),
        F.round(p, 4).cast("decimal(18,4)").alias("pe_rvu"),
        F.round(m, 4).cast("decimal(18,4)").alias("mp_rvu"),
        F.round(total, 4).cast("decimal(18,4)").alias("total_rvu"),
        cf.alias("conversion_factor"),
        F.round(total * cf, 2).cast("decimal(18,2)").alias("reimbursement"))


def price_table(lines: DataFrame, rvu: DataFrame, as_of) -> DataFrame:
    """Adds ``priced`` (row found with a conversion factor) and ``amount``
    (exact, unrounded; 0 when not priced)."""
    j = with_fee_schedule(lines, rvu, as_of)
    units = F.coalesce(F.col("units"), F.lit(1)).cast("decimal(10,0)")
    priced = F.col("_code").isNotNull() & F.col("_cf").isNotNull()
    amount = F.when(priced, (F.col("_total") * units * F.col("_cf")).cast("decimal(28,6)")) \
        .otherwise(F.lit(0).cast("decimal(28,6)"))
    keep = [c for c in lines.columns]
    return j.select(*keep, priced.alias("priced"), amount.alias("amount"))
