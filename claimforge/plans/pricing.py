"""Pricing jobs and RVU reports: line pricing in three modes, effective
RVU resolution, pricing audit, reimbursement variance, payer contract
comparison, top procedures, RVU by category and revenue by payer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions import pct, ratio
from claimforge.operators.dedup import latest_lines
from claimforge.operators.pricing import (fee_schedule, price_fast, price_full, price_table)
from claimforge.operators.rvu import covering_version, rvu_in_force, rvu_on_service_date
from claimforge.plans.params import as_of_date, between_inclusive, optional_eq
from claimforge.sources.tables import Tables


# Line columns each pricing mode reads (also the tie-break order among copies).
FAST_LINE_COLUMNS = ["procedure_code", "units"]
FULL_LINE_COLUMNS = ["procedure_code", "units", "modifier_codes"]


def _lines_as_of(as_of, t: Tables):
    # The pricing date defaults to the newest claim's creation date.
    return as_of_date(as_of, t.claims, "created_at")


def _claims_as_of(as_of, t: Tables):
    return as_of_date(as_of, t.claims, "created_at")


def fast_priced_lines(lines: DataFrame, rvu: DataFrame, as_of) -> DataFrame:
    """Deduplicated lines priced at the fixed factor, with the claim total of
    the rounded line amounts."""
    priced = price_fast(latest_lines(lines, FAST_LINE_COLUMNS), rvu, as_of)
    return priced.withColumn(
        "claim_reimbursement",
        F.sum("line_reimbursement").over(Window.partitionBy("claim_id")).cast("decimal(22,2)"))


def price_lines_fast(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Every (deduplicated) line priced as total RVU x units x 38.87."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    p = fast_priced_lines(t.claim_lines, t.rvu_data, d)
    return p.select("claim_id", "line_number", "procedure_code", "rvu_total",
                    F.col("units"), "line_reimbursement", "claim_reimbursement")


def fully_priced_lines(t: Tables, as_of) -> DataFrame:
    lines = latest_lines(t.claim_lines, FULL_LINE_COLUMNS)
    c = t.claims.select(F.col("id").alias("_cid"), F.col("insurance_type").alias("_ins"),
                        F.col("facility_id").alias("_fac_id"))
    j = lines.join(c, lines.claim_id == c._cid, "inner")
    return price_full(j, t.rvu_data, t.facilities, as_of, insurance_col="_ins", facility_col="_fac_id")


def price_lines_full(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Lines priced with modifiers, facility GPCI, units and payer factor."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    return fully_priced_lines(t, d).select("claim_id", "line_number", "work_rvu", "pe_rvu", "mp_rvu",
                                           "total_rvu", "conversion_factor", "reimbursement")


def price_lines_table(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Every line row priced at its fee-schedule row's own factor, totalled
    per claim."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    p = price_table(t.claim_lines, t.rvu_data, d)
    return (p.groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("priced").alias("priced_lines"),
                 F.round(F.sum("amount"), 2).cast("decimal(22,2)").alias("expected_reimbursement")))


def effective_rvu_asof(spark: SparkSession, base: str, as_of=None, mode: str = "as_of") -> DataFrame:
    """The fee-schedule row in force per code at ``as_of`` (mode 'as_of'), or
    per line at its own service date (mode 'service_date')."""
    t = Tables(spark, base)
    if mode == "service_date":
        lines = t.claim_lines.filter(F.col("service_date").isNotNull()).select(
            "procedure_code", "service_date")
        return rvu_on_service_date(lines, t.rvu_data)
    d = _lines_as_of(as_of, t)
    r = rvu_in_force(t.rvu_data, d)
    return r.select("procedure_code", F.lit(d).cast("date").alias("on_date"), "effective_date",
                    "work_rvu", "total_rvu")


def pricing_audit(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Priced lines with missing/zero RVU, RVU above 50, or reimbursement
    above twice the charge; one row per (line, issue)."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    p = fully_priced_lines(t, d)
    issues = F.array_compact(F.array(
        F.when(F.col("total_rvu") == 0, F.lit("missing_rvu")),
        F.when(F.col("total_rvu") > 50, F.lit("high_rvu")),
        F.when((F.col("reimbursement") != 0) & (F.col("charge_amount") != 0)
               & (F.col("reimbursement") > F.col("charge_amount") * 2), F.lit("high_reimbursement"))))
    return (p.select("claim_id", "line_number", "procedure_code", F.explode(issues).alias("issue"),
                     "total_rvu", "reimbursement", "charge_amount"))


def claim_expected_fast(t: Tables, as_of, round_lines: bool = True) -> DataFrame:
    """Per claim with lines: the fast-priced expected reimbursement, either
    the sum of the rounded line amounts or the rounded sum of exact ones."""
    p = price_fast(latest_lines(t.claim_lines, FAST_LINE_COLUMNS), t.rvu_data, as_of)
    total = (F.sum("line_reimbursement") if round_lines
             else F.round(F.sum("line_amount_exact"), 2))
    return p.groupBy(F.col("claim_id").alias("_cid")).agg(total.cast("decimal(22,2)").alias("expected"))


VARIANCE_EDGES = [-50, -25, -10, -5, 0, 5, 10, 25, 50]


def reimbursement_variance_histogram(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Cumulative histogram of (charged - expected) / expected x 100 per claim.
    Each claim lands in one bucket; the cumulative counts are a running sum
    over the ten bucket rows."""
    t = Tables(spark, base)
    d = _claims_as_of(as_of, t)
    e = claim_expected_fast(t, d).filter(F.col("expected") != 0)
    c = t.claims.select("id", "total_charges")
    j = c.join(e, c.id == e._cid, "inner")
    var = ((F.col("total_charges") - F.col("expected")) * 100 / F.col("expected"))
    idx = F.lit(len(VARIANCE_EDGES))
    for i in reversed(range(len(VARIANCE_EDGES))):
        idx = F.when(var <= F.lit(VARIANCE_EDGES[i]), F.lit(i)).otherwise(idx)
    counts = j.groupBy(idx.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    edges = spark.createDataFrame([(i, str(v)) for i, v in enumerate(VARIANCE_EDGES)] +
                                  [(len(VARIANCE_EDGES), "+Inf")], "_i int, le string")
    h = edges.join(counts, edges._i == counts._b, "left")
    w = Window.orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    return h.select("le", F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("bigint").alias("claims"))


def top_procedures_by_rvu(spark: SparkSession, base: str, as_of=None, limit: int = 20) -> DataFrame:
    """The procedure codes with the largest total RVU over all line rows."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    fs = fee_schedule(t.rvu_data, d)
    j = t.claim_lines.join(fs, F.col("procedure_code") == fs._code, "inner")
    units = F.coalesce("units", F.lit(1))
    g = (j.groupBy("procedure_code")
         .agg(F.count(F.lit(1)).alias("line_count"),
              F.sum(units).cast("bigint").alias("units"),
              F.sum(F.col("_total") * units).cast("decimal(28,4)").alias("total_rvu"),
              F.sum("charge_amount").cast("decimal(20,2)").alias("charges")))
    top = g.orderBy(F.desc("total_rvu"), F.asc("procedure_code")).limit(limit)
    top = top.join(fs.select("_code", F.col("_description").alias("description"), F.col("_category").alias("category")),
                   F.col("procedure_code") == F.col("_code"), "left")
    w = Window.orderBy(F.desc("total_rvu"), F.asc("procedure_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "procedure_code",
                      "description", "category", "line_count", "units", "total_rvu", "charges")


def rvu_by_category(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Total RVU, lines and distinct procedures per fee-schedule category with
    shares, plus an all-categories row (category null)."""
    t = Tables(spark, base)
    d = _lines_as_of(as_of, t)
    fs = fee_schedule(t.rvu_data, d)
    j = t.claim_lines.join(fs, F.col("procedure_code") == fs._code, "inner")
    units = F.coalesce("units", F.lit(1))
    g = (j.withColumn("category", F.col("_category")).rollup("category")
         .agg(F.count(F.lit(1)).alias("lines"),
              F.countDistinct("procedure_code").alias("distinct_procedures"),
              F.sum(F.col("_total") * units).cast("decimal(28,4)").alias("total_rvu"),
              F.grouping("category").alias("_g")))
    grand = F.max(F.when(F.col("_g") == 1, F.col("total_rvu"))).over(Window.partitionBy(F.lit(1)))
    return g.select("category", "lines", "distinct_procedures", "total_rvu",
                    F.when(F.col("_g") == 1, F.lit(100.0))
                    .otherwise(pct("total_rvu", grand)).alias("share"))


def revenue_by_payer(spark: SparkSession, base: str, as_of=None, start=None, end=None,
                     facility_id=None) -> DataFrame:
    """Claims, charges, fast-priced reimbursement, rate and share per
    insurance type, with the top payer marked."""
    t = Tables(spark, base)
    d = _claims_as_of(as_of, t)
    c = t.claims.filter(between_inclusive("created_at", start, end) & optional_eq("facility_id", facility_id))
    e = claim_expected_fast(t, d, round_lines=False)
    j = c.join(e, c.id == e._cid, "left")
    g = (j.groupBy("insurance_type")
         .agg(F.count(F.lit(1)).alias("claims"),
              F.sum("total_charges").cast("decimal(22,2)").alias("charges"),
              F.coalesce(F.sum("expected"), F.lit(0)).cast("decimal(22,2)").alias("reimbursement")))
    allw = Window.partitionBy(F.lit(1))
    top = F.first("insurance_type").over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("charges"), F.asc_nulls_first("insurance_type")))
    return g.select("insurance_type", "claims", "charges", "reimbursement",
                    pct("reimbursement", "charges", 0).alias("rate"),
                    pct("charges", F.sum("charges").over(allw)).alias("share"),
                    F.col("insurance_type").eqNullSafe(top).alias("is_top"))


def claims_with_contract(claims: DataFrame, payer_classes: DataFrame) -> DataFrame:
    """Claims with the payer-class contract row covering their creation date."""
    return covering_version(
        claims.withColumn("_on", F.to_date("created_at")), payer_classes,
        ["facility_id", "financial_class_id"], "_on",
        ["financial_class_name", "payer_name", "payer_type", "reimbursement_rate"])


def revenue_by_class_payer(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Claims, lines, charges and share per financial class and payer; the
    class contract is matched on facility *and* class, at the claim date."""
    t = Tables(spark, base)
    c = t.claims.filter(between_inclusive("created_at", start, end)).select(
        "id", "facility_id", "financial_class_id", "created_at", "total_charges")
    m = claims_with_contract(c, t.payer_classes).filter(F.col("v_effective_date").isNotNull())
    lc = t.claim_lines.groupBy(F.col("claim_id").alias("_cid")).agg(F.count(F.lit(1)).alias("_lines"))
    j = m.join(lc, m.id == lc._cid, "left")
    g = (j.groupBy(F.col("v_financial_class_name").alias("financial_class_name"),
                   F.col("v_payer_name").alias("payer_name"), F.col("v_payer_type").alias("payer_type"),
                   F.col("v_reimbursement_rate").alias("reimbursement_rate"))
         .agg(F.countDistinct("id").alias("claim_count"),
              F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
              F.sum("total_charges").cast("decimal(22,2)").alias("charges")))
    return g.withColumn("share", pct("charges", F.sum("charges").over(Window.partitionBy(F.lit(1)))))


def payer_contract_rates(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Contracted reimbursement rate of each facility and financial class
    against the actual fast-priced rate of its claims (expected / charges)."""
    t = Tables(spark, base)
    d = _claims_as_of(as_of, t)
    c = t.claims.select("id", "facility_id", "financial_class_id", "created_at", "total_charges")
    m = claims_with_contract(c, t.payer_classes)
    e = claim_expected_fast(t, d, round_lines=False)
    j = m.join(e, m.id == e._cid, "left")
    g = (j.groupBy("facility_id", "financial_class_id")
         .agg(F.first("v_payer_name", ignorenulls=True).alias("payer_name"),
              F.max("v_reimbursement_rate").alias("contracted_rate"),
              F.count(F.lit(1)).alias("claims"),
              F.count_if(F.col("v_effective_date").isNull()).alias("uncontracted_claims"),
              F.sum("total_charges").cast("decimal(22,2)").alias("charges"),
              F.coalesce(F.sum("expected"), F.lit(0)).cast("decimal(22,2)").alias("expected_reimbursement")))
    actual = ratio("expected_reimbursement", "charges")
    return g.select("facility_id", "financial_class_id", "payer_name", "contracted_rate", "claims",
                    "uncontracted_claims", "charges", "expected_reimbursement",
                    actual.alias("actual_rate"),
                    (actual - F.col("contracted_rate").cast("double")).alias("rate_gap"))


def scenario_estimates(scenarios: DataFrame, rvu: DataFrame, facilities: DataFrame, as_of) -> DataFrame:
    """Price a table of scenarios (scenario_id, procedure_code, units,
    insurance_type, facility_id, modifiers) with the full pricing rules."""
    s = scenarios.withColumn("modifier_codes", F.col("modifiers"))
    p = price_full(s, rvu, facilities, as_of)
    return p.select("scenario_id", "procedure_code", "units", "insurance_type", "facility_id",
                    "modifiers", "work_rvu", "pe_rvu", "mp_rvu", "total_rvu", "conversion_factor",
                    "reimbursement")


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB) for the default parameters (as_of = newest claim day).
# ---------------------------------------------------------------------------

_AS_OF = "(SELECT CAST(max(created_at) AS DATE) FROM claims)"
RVU_NOW_SQL = f"""rvu_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY procedure_code ORDER BY effective_date DESC, total_rvu DESC) AS rn
                 FROM rvu_data WHERE end_date IS NULL OR end_date >= {_AS_OF}) WHERE rn = 1)"""


def _lines_dedup(ties: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ties)
    return f"""lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, line_number
                                               ORDER BY updated_at DESC, charge_amount DESC NULLS LAST, {order}) AS rn2
                 FROM claim_lines) WHERE rn2 = 1)"""


LINES_DEDUP_SQL = _lines_dedup(FAST_LINE_COLUMNS)
EFFECTIVE_TOTAL_SQL = "coalesce(r.total_rvu, r.work_rvu + r.practice_expense_rvu + r.malpractice_rvu)"

PRICE_LINES_FAST_SQL = f"""
WITH {RVU_NOW_SQL}, {LINES_DEDUP_SQL},
p AS (SELECT l.claim_id, l.line_number, l.procedure_code,
        CAST(coalesce({EFFECTIVE_TOTAL_SQL}, 0.1) AS DECIMAL(8,4)) AS rvu_total, l.units,
        CAST(round(CAST(coalesce({EFFECTIVE_TOTAL_SQL}, 0.1) AS DECIMAL(8,4)) * coalesce(l.units, 1) * 38.87, 2) AS DECIMAL(12,2))
          AS line_reimbursement
      FROM lines l LEFT JOIN rvu_now r ON l.procedure_code = r.procedure_code)
SELECT *, CAST(sum(line_reimbursement) OVER (PARTITION BY claim_id) AS DECIMAL(22,2)) AS claim_reimbursement FROM p
"""

PRICE_LINES_TABLE_SQL = f"""
WITH {RVU_NOW_SQL}
SELECT l.claim_id, count(*) AS lines, count(*) FILTER (WHERE r.procedure_code IS NOT NULL AND r.conversion_factor IS NOT NULL)
    AS priced_lines,
  CAST(round(sum(CASE WHEN r.procedure_code IS NOT NULL AND r.conversion_factor IS NOT NULL
                      THEN {EFFECTIVE_TOTAL_SQL} * coalesce(l.units, 1) * r.conversion_factor ELSE 0 END), 2) AS DECIMAL(22,2))
    AS expected_reimbursement
FROM claim_lines l LEFT JOIN rvu_now r ON l.procedure_code = r.procedure_code
GROUP BY 1
"""

EFFECTIVE_RVU_ASOF_SQL = f"""
WITH {RVU_NOW_SQL}
SELECT procedure_code, {_AS_OF} AS on_date, effective_date, work_rvu, total_rvu FROM rvu_now
"""

TOP_PROCEDURES_BY_RVU_SQL = f"""
WITH {RVU_NOW_SQL},
g AS (SELECT l.procedure_code, any_value(r.description) AS description, any_value(r.category) AS category,
        count(*) AS line_count, CAST(sum(coalesce(l.units, 1)) AS BIGINT) AS units,
        CAST(sum({EFFECTIVE_TOTAL_SQL} * coalesce(l.units, 1)) AS DECIMAL(28,4)) AS total_rvu,
        CAST(sum(l.charge_amount) AS DECIMAL(20,2)) AS charges
      FROM claim_lines l JOIN rvu_now r ON l.procedure_code = r.procedure_code GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_rvu DESC, procedure_code) AS INTEGER) AS rank, procedure_code, description,
  category, line_count, units, total_rvu, charges
FROM g ORDER BY total_rvu DESC, procedure_code LIMIT 20
"""

RVU_BY_CATEGORY_SQL = f"""
WITH {RVU_NOW_SQL},
j AS (SELECT r.category, l.procedure_code, {EFFECTIVE_TOTAL_SQL} * coalesce(l.units, 1) AS rvu
      FROM claim_lines l JOIN rvu_now r ON l.procedure_code = r.procedure_code),
g AS (SELECT category, count(*) AS lines, count(DISTINCT procedure_code) AS distinct_procedures,
        CAST(sum(rvu) AS DECIMAL(28,4)) AS total_rvu FROM j GROUP BY 1
      UNION ALL
      SELECT NULL, count(*), count(DISTINCT procedure_code), CAST(sum(rvu) AS DECIMAL(28,4)) FROM j)
SELECT *, CASE WHEN category IS NULL THEN 100.0
               ELSE total_rvu * 100.0 / (SELECT total_rvu FROM g WHERE category IS NULL) END AS share
FROM g
"""

REVENUE_BY_PAYER_SQL = f"""
WITH {RVU_NOW_SQL}, {LINES_DEDUP_SQL},
e AS (SELECT l.claim_id, round(sum(CAST(coalesce({EFFECTIVE_TOTAL_SQL}, 0.1) AS DECIMAL(8,4)) * coalesce(l.units, 1) * 38.87), 2)
        AS expected FROM lines l LEFT JOIN rvu_now r ON l.procedure_code = r.procedure_code GROUP BY 1),
g AS (SELECT insurance_type, count(*) AS claims, CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges,
        CAST(coalesce(sum(expected), 0) AS DECIMAL(22,2)) AS reimbursement
      FROM claims c LEFT JOIN e ON e.claim_id = c.id GROUP BY 1)
SELECT insurance_type, claims, charges, reimbursement,
  CASE WHEN charges <> 0 THEN reimbursement * 100.0 / charges ELSE 0.0 END AS rate,
  charges * 100.0 / sum(charges) OVER () AS share,
  insurance_type IS NOT DISTINCT FROM first_value(insurance_type) OVER (ORDER BY charges DESC, insurance_type NULLS FIRST)
    AS is_top
FROM g
"""

REVENUE_BY_CLASS_PAYER_SQL = """
WITH m AS (
  SELECT c.id, c.total_charges, p.financial_class_name, p.payer_name, p.payer_type, p.reimbursement_rate,
         row_number() OVER (PARTITION BY c.id ORDER BY p.effective_date DESC) AS rn
  FROM claims c JOIN payer_classes p ON p.facility_id = c.facility_id AND p.financial_class_id = c.financial_class_id
   AND p.effective_date <= CAST(c.created_at AS DATE) AND (p.end_date IS NULL OR CAST(c.created_at AS DATE) <= p.end_date)),
lc AS (SELECT claim_id, count(*) AS n FROM claim_lines GROUP BY 1),
g AS (SELECT financial_class_name, payer_name, payer_type, reimbursement_rate, count(DISTINCT id) AS claim_count,
        CAST(coalesce(sum(lc.n), 0) AS BIGINT) AS line_count, CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges
      FROM m LEFT JOIN lc ON lc.claim_id = m.id WHERE rn = 1 GROUP BY 1, 2, 3, 4)
SELECT *, charges * 100.0 / sum(charges) OVER () AS share FROM g
"""

PRICING_AUDIT_SQL = f"""
WITH {RVU_NOW_SQL}, {_lines_dedup(FULL_LINE_COLUMNS)},
j AS (SELECT l.claim_id, l.line_number, l.procedure_code, l.charge_amount, l.units, l.modifier_codes,
        c.insurance_type, coalesce(f.work_gpci, 1.000) AS gw, coalesce(f.pe_gpci, 1.000) AS gp,
        coalesce(f.mp_gpci, 1.000) AS gm, coalesce(r.work_rvu, 0) AS w, coalesce(r.practice_expense_rvu, 0) AS p,
        coalesce(r.malpractice_rvu, 0) AS m
      FROM lines l JOIN claims c ON l.claim_id = c.id
      LEFT JOIN rvu_now r ON l.procedure_code = r.procedure_code
      LEFT JOIN facilities f ON f.facility_id = c.facility_id),
k AS (SELECT *, coalesce((SELECT product(CASE x WHEN '26' THEN 0.26 WHEN 'TC' THEN 0.74 WHEN '50' THEN 1.5 WHEN '51' THEN 0.5
          WHEN '52' THEN 0.5 WHEN '53' THEN 0 WHEN '22' THEN 1.25 WHEN '78' THEN 0.7 WHEN '79' THEN 1
          WHEN '80' THEN 0.16 WHEN '81' THEN 0.16 WHEN '82' THEN 0.16 WHEN 'AS' THEN 0.16 ELSE 1 END)
          FROM unnest(modifier_codes) t(x)), 1) AS factor FROM j),
t AS (SELECT *, CAST(CAST(CAST(w * CAST(factor AS DECIMAL(20,8)) AS DECIMAL(30,12)) * gw AS DECIMAL(30,12)) * coalesce(units, 1) AS DECIMAL(30,12))
          + CAST(CAST(CAST(p * CAST(factor AS DECIMAL(20,8)) AS DECIMAL(30,12)) * gp AS DECIMAL(30,12)) * coalesce(units, 1) AS DECIMAL(30,12))
          + CAST(CAST(CAST(m * CAST(factor AS DECIMAL(20,8)) AS DECIMAL(30,12)) * gm AS DECIMAL(30,12)) * coalesce(units, 1) AS DECIMAL(30,12)) AS tot,
        CASE WHEN upper(trim(insurance_type)) IN ('MEDICARE', 'MEDICARE_ADVANTAGE') THEN 36.04
             WHEN upper(trim(insurance_type)) = 'MEDICAID' THEN 30.634 ELSE 39.644 END AS cf FROM k),
u AS (SELECT claim_id, line_number, procedure_code, CAST(round(tot, 4) AS DECIMAL(18,4)) AS total_rvu,
        CAST(round(CAST(tot * CAST(cf AS DECIMAL(8,3)) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS reimbursement,
        charge_amount FROM t)
SELECT claim_id, line_number, procedure_code, 'missing_rvu' AS issue, total_rvu, reimbursement, charge_amount FROM u WHERE total_rvu = 0
UNION ALL SELECT claim_id, line_number, procedure_code, 'high_rvu', total_rvu, reimbursement, charge_amount FROM u WHERE total_rvu > 50
UNION ALL SELECT claim_id, line_number, procedure_code, 'high_reimbursement', total_rvu, reimbursement, charge_amount FROM u
  WHERE reimbursement <> 0 AND charge_amount <> 0 AND reimbursement > 2 * charge_amount
"""
