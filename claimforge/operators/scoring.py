"""Claim features and rule scorers.

Features are plain columns computed from the claim row and a per-claim
line roll-up (lines are aggregated per claim before they meet the claim).
Scorers are ``when`` chains; model probabilities are combined with
null-aware weighted averages.  Nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions import age_days365, surgery_code
from claimforge.operators.dedup import latest_lines

# Feature order of the ten-feature scoring vector.
SCORING_FEATURES = [
    "total_charges", "line_item_count", "patient_age", "service_duration_days", "unique_procedures",
    "has_surgery_codes", "insurance_type_encoded", "financial_class_encoded",
    "avg_line_item_charge", "max_line_item_charge",
]

# Feature order of the 34-feature vector of the first scorer.
BASIC_FEATURES = [
    "facility_id_hash", "insurance_type_encoded", "financial_class_encoded",
    "patient_age", "patient_age_group", "has_middle_name",
    "total_charges", "log_total_charges", "line_item_count",
    "avg_line_item_charge", "max_line_item_charge", "min_line_item_charge",
    "std_line_item_charge", "charge_variance",
    "billing_provider_hash", "has_attending_provider", "unique_rendering_providers",
    "service_duration_days", "admission_duration_days", "service_month",
    "service_weekday", "is_weekend_service", "service_quarter",
    "primary_dx_category", "total_diagnosis_codes", "is_mental_health", "is_injury",
    "unique_procedures", "total_units", "avg_units_per_procedure",
    "has_surgery_codes", "surgery_procedure_ratio",
    "charge_per_service_day", "units_per_dollar",
]


def hash_bucket(c, n: int) -> Column:
    """Stable hash bucket 0..n-1 of a text (same text, same bucket, every run)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))), F.lit(n)).cast("int")


def line_rollup(lines: DataFrame) -> DataFrame:
    """Per-claim statistics of the (already deduplicated) lines.

    Distinct values are counted as sets, since a claim's lines are few: several
    distinct counts would copy every line for each and hold all copies in memory."""
    ch = F.coalesce(F.col("charge_amount"), F.lit(0)).cast("double")
    units = F.coalesce(F.col("units"), F.lit(1))
    return lines.groupBy(F.col("claim_id").alias("_rc")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(ch).alias("_avg"), F.max(ch).alias("_max"), F.min(ch).alias("_min"),
        F.stddev_pop(ch).alias("_std"), F.var_pop(ch).alias("_var"),
        F.size(F.collect_set(F.coalesce("procedure_code", F.lit("")))).cast("bigint").alias("_uniq"),
        F.max(surgery_code("procedure_code").cast("int")).alias("_surg"),
        F.count_if(surgery_code("procedure_code")).alias("_surg_n"),
        F.sum(units).alias("_units"),
        F.size(F.collect_set("rendering_provider_npi")).cast("bigint").alias("_rend"))


# Line columns the features read (also the tie-break order among copies).
FEATURE_LINE_COLUMNS = ["procedure_code", "units", "rendering_provider_npi"]


def claims_with_rollup(claims: DataFrame, lines: DataFrame, dedup: bool = True) -> DataFrame:
    l = latest_lines(lines, FEATURE_LINE_COLUMNS) if dedup else lines
    r = line_rollup(l)
    return claims.join(r, claims.id == r._rc, "left")


def scoring_features(claims: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """The ten-feature scoring vector per claim (see ``SCORING_FEATURES``)."""
    d = F.lit(as_of).cast("date")
    j = claims_with_rollup(claims, lines)
    return j.select(
        "id",
        F.col("total_charges").cast("double").alias("total_charges"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("line_item_count"),
        age_days365("patient_date_of_birth", d).alias("patient_age"),
        (F.datediff("service_to_date", "service_from_date") + 1).cast("int").alias("service_duration_days"),
        F.coalesce("_uniq", F.lit(0)).cast("int").alias("unique_procedures"),
        F.coalesce("_surg", F.lit(0)).cast("int").alias("has_surgery_codes"),
        hash_bucket("insurance_type", 1000).alias("insurance_type_encoded"),
        hash_bucket("financial_class", 1000).alias("financial_class_encoded"),
        F.coalesce("_avg", F.lit(0.0)).alias("avg_line_item_charge"),
        F.coalesce("_max", F.lit(0.0)).alias("max_line_item_charge"))


def basic_features(claims: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """The 34-feature vector in its fixed order, plus ``features`` as an
    ``array<double>`` (missing values 0)."""
    d = F.lit(as_of).cast("date")
    j = claims_with_rollup(claims, lines)
    age = age_days365("patient_date_of_birth", d)
    n = F.coalesce("_n", F.lit(0))
    z = F.lit(0.0)
    total = F.col("total_charges").cast("double")
    sdays = F.datediff("service_to_date", "service_from_date") + 1
    wd = F.weekday("service_from_date")
    dx = F.upper(F.substring("primary_diagnosis_code", 1, 1))
    units = F.coalesce("_units", F.lit(0))
    cols = {
        "facility_id_hash": hash_bucket("facility_id", 10000),
        "insurance_type_encoded": hash_bucket("insurance_type", 1000),
        "financial_class_encoded": hash_bucket("financial_class", 1000),
        "patient_age": age,
        "patient_age_group": F.when(age < 18, 0).when(age < 30, 1).when(age < 50, 2).when(age < 65, 3).otherwise(4),
        "has_middle_name": F.when(F.coalesce(F.length("patient_middle_name"), F.lit(0)) > 0, 1).otherwise(0),
        "total_charges": total,
        "log_total_charges": F.log1p(F.greatest(total, F.lit(0.0))),
        "line_item_count": n,
        "avg_line_item_charge": F.coalesce("_avg", z), "max_line_item_charge": F.coalesce("_max", z),
        "min_line_item_charge": F.coalesce("_min", z), "std_line_item_charge": F.coalesce("_std", z),
        "charge_variance": F.coalesce("_var", z),
        "billing_provider_hash": hash_bucket("billing_provider_npi", 10000),
        "has_attending_provider": F.when(F.coalesce(F.length("attending_provider_npi"), F.lit(0)) > 0, 1).otherwise(0),
        "unique_rendering_providers": F.coalesce("_rend", F.lit(0)),
        "service_duration_days": sdays,
        "admission_duration_days": F.datediff("discharge_date", "admission_date") + 1,
        "service_month": F.month("service_from_date"), "service_weekday": wd,
        "is_weekend_service": F.when(wd >= 5, 1).otherwise(0),
        "service_quarter": F.quarter("service_from_date"),
        "primary_dx_category": F.ascii(F.coalesce(dx, F.lit("Z"))),
        "total_diagnosis_codes": F.coalesce(F.size("diagnosis_codes"), F.lit(0)) + 1,
        "is_mental_health": F.when(dx.isin("F", "Z"), 1).otherwise(0),
        "is_injury": F.when(dx.isin("S", "T"), 1).otherwise(0),
        "unique_procedures": F.coalesce("_uniq", F.lit(0)),
        "total_units": units,
        "avg_units_per_procedure": F.when(n > 0, units / n).otherwise(z),
        "has_surgery_codes": F.coalesce("_surg", F.lit(0)),
        "surgery_procedure_ratio": F.when(n > 0, F.col("_surg_n") / n).otherwise(z),
        "charge_per_service_day": F.when(sdays != 0, total / sdays).otherwise(z),
        "units_per_dollar": F.when((n > 0) & (total > 0), units / total).otherwise(z),
    }
    sel = [F.coalesce(cols[k].cast("double"), z).alias(k) for k in BASIC_FEATURES]
    out = j.select("id", *sel)
    return out.withColumn("features", F.array(*[F.col(k) for k in BASIC_FEATURES]))


def fast_rule_score(features: DataFrame) -> DataFrame:
    """The scoring stage's rule scorer: first match wins."""
    c = F.col
    reason = (F.when(c("total_charges") > 50000, F.lit("high_charges"))
              .when(c("line_item_count") == 0, F.lit("no_line_items"))
              .when((c("patient_age") > 120) | (c("patient_age") < 0), F.lit("invalid_age"))
              .otherwise(F.lit("fast_rules_approval")))
    conf = (F.when(reason == "high_charges", 0.9).when(reason == "no_line_items", 0.95)
            .when(reason == "invalid_age", 0.8).otherwise(0.75))
    accept = reason == "fast_rules_approval"
    msg = F.when(~accept, F.concat(F.lit("ML rejection: "), reason, F.lit(" (confidence: "),
                                   F.format_number(conf, 2), F.lit(")")))
    return features.select("*", accept.alias("should_process"), conf.cast("double").alias("confidence"),
                           reason.alias("reason"), msg.alias("message"))


def first_rule_score(features: DataFrame) -> DataFrame:
    """The first scorer's fallback rules: > 100 000 reject (0.9), no lines
    reject (0.95), else accept (0.7) — as a probability of approval."""
    c = F.col
    p = (F.when(c("total_charges") > 100000, 0.1).when(c("line_item_count") == 0, 0.05).otherwise(0.7))
    return features.withColumn("rule_probability", p.cast("double"))


def weighted_ensemble(df: DataFrame, prob_cols: dict[str, float], threshold: float = 0.85) -> DataFrame:
    """Combine model probabilities with weights renormalised over the models
    present (non-null) on each row; confidence = 2 x |p - 0.5|."""
    num = None
    den = None
    used = []
    for col, w in prob_cols.items():
        present = F.col(col).isNotNull()
        term = F.when(present, F.col(col) * w).otherwise(0.0)
        wt = F.when(present, F.lit(w)).otherwise(0.0)
        num = term if num is None else num + term
        den = wt if den is None else den + wt
        used.append(F.when(present, F.lit(col)))
    p = F.when(den > 0, num / den)
    return df.select("*", p.alias("ensemble_probability"),
                     (F.abs(p - 0.5) * 2).alias("ensemble_confidence"),
                     F.concat_ws("+", *used).alias("models_used"),
                     F.coalesce(p > threshold, F.lit(False)).alias("should_process_ensemble"))


def financial_anomaly(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Score 0.5 for total > 100 000, + 0.3 mean line > 5 000, + 0.2 line
    charge variation (population std / mean) > 2, capped at 1."""
    j = claims_with_rollup(claims, lines)
    n = F.coalesce("_n", F.lit(0))
    avg = F.coalesce("_avg", F.lit(0.0))
    cv = F.when((n >= 2) & (avg != 0), F.col("_std") / avg).otherwise(0.0)
    score = (F.when(F.col("total_charges") > 100000, 0.5).otherwise(0.0)
             + F.when(avg > 5000, 0.3).otherwise(0.0) + F.when(cv > 2, 0.2).otherwise(0.0))
    return j.select("id", avg.alias("avg_line"), cv.alias("cv"), F.least(score, F.lit(1.0)).alias("score"))


# Procedure codes per service specialty used by the complexity score.
SPECIALTY_CODES = {
    "emergency": ["99281", "99282", "99283", "99284", "99285"],
    "surgery": ["10021", "10040", "10060", "10080", "10120"],
    "radiology": ["70010", "70015", "70100", "70110", "70120"],
    "laboratory": ["80047", "80048", "80050", "80051", "80053"],
    "pathology": ["88104", "88106", "88107", "88108", "88112"],
}


def risk_scores(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Composite risk scores per claim from its deduplicated lines:
    financial risk (charges and line count), clinical complexity (distinct
    procedures), fraud risk (their mean) and procedure complexity (0.1 per
    line, 0.2 per surgical line in 10021..69990, 0.1 per specialty touched,
    capped at 1)."""
    l = latest_lines(lines, ["procedure_code"])
    code = F.col("procedure_code")
    surgical = code.rlike(r"^[0-9]+$") & code.try_cast("bigint").between(10021, 69990)
    spec = None
    for name, codes in SPECIALTY_CODES.items():
        e = F.when(code.isin(*codes), F.lit(name))
        spec = e if spec is None else F.coalesce(spec, e)
    per = l.groupBy(F.col("claim_id").alias("_rc")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("procedure_code").alias("_coded"),
        F.countDistinct("procedure_code").alias("_uniq"),
        F.count_if(F.coalesce(surgical, F.lit(False))).alias("_surg"),
        F.countDistinct(spec).alias("_spec"),
        F.count_if(code.isin(*SPECIALTY_CODES["emergency"])).alias("_er"))
    j = claims.select("id", "total_charges").join(per, F.col("id") == F.col("_rc"), "left")
    n, uniq = F.coalesce("_n", F.lit(0)), F.coalesce("_uniq", F.lit(0))
    total = F.col("total_charges").cast("double")
    fin = (F.when(total > 50000, 0.4).otherwise(0.0) + F.when(total > 100000, 0.3).otherwise(0.0)
           + F.when(n > 20, 0.2).otherwise(0.0) + F.when(n > 50, 0.1).otherwise(0.0))
    clin = F.when(uniq > 10, 0.3).otherwise(0.0) + F.when(uniq > 20, 0.2).otherwise(0.0)
    coded = F.coalesce("_coded", F.lit(0))
    proc = F.when(coded == 0, 0.0).otherwise(F.least(
        F.lit(1.0), coded * 0.1 + F.coalesce("_surg", F.lit(0)) * 0.2 + F.coalesce("_spec", F.lit(0)) * 0.1))
    return j.select("id", fin.alias("financial_risk_score"), clin.alias("clinical_complexity_score"),
                    ((fin + clin) / 2).alias("fraud_risk_score"), proc.alias("procedure_complexity"),
                    F.coalesce("_er", F.lit(0)).alias("emergency_procedures"))
