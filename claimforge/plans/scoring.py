"""Claim features, rule scoring, anomaly scores, ensembles and classifier
metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators.scoring import (basic_features, fast_rule_score, financial_anomaly,
                                          first_rule_score, risk_scores, scoring_features,
                                          weighted_ensemble)
from claimforge.plans.params import as_of_date
from claimforge.sources.tables import Tables


def claim_features_scoring(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The ten-feature vector per claim used by the scoring stage."""
    t = Tables(spark, base)
    return scoring_features(t.claims, t.claim_lines, as_of_date(as_of, t.claims, "created_at"))


def claim_features_basic(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The 34-feature vector of the first scorer in its fixed order."""
    t = Tables(spark, base)
    return basic_features(t.claims, t.claim_lines, as_of_date(as_of, t.claims, "created_at"))


def scored_claims(t: Tables, as_of) -> DataFrame:
    return fast_rule_score(scoring_features(t.claims, t.claim_lines, as_of))


def rule_scoring(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Fast rule scorer: approve or reject with confidence, reason and the
    rejection message."""
    t = Tables(spark, base)
    s = scored_claims(t, as_of_date(as_of, t.claims, "created_at"))
    return s.select("id", "should_process", "confidence", "reason", "message")


def financial_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based financial anomaly score per claim."""
    t = Tables(spark, base)
    return financial_anomaly(t.claims, t.claim_lines)


def ensemble_scoring(spark: SparkSession, base: str, as_of=None, threshold: float = 0.85) -> DataFrame:
    """Weighted ensemble (0.4 / 0.4 / 0.2, renormalised over the scores
    present) of three claim-level scores: the fast scorer's approval
    probability, the first scorer's fallback probability, and one minus the
    financial anomaly score."""
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    s = fast_rule_score(scoring_features(t.claims, t.claim_lines, d))
    s = first_rule_score(s)
    fast_p = F.when(F.col("should_process"), F.col("confidence")).otherwise(1 - F.col("confidence"))
    a = financial_anomaly(t.claims, t.claim_lines).select(F.col("id").alias("_aid"), "score")
    j = s.join(a, s.id == a._aid, "left")
    j = j.select("id", fast_p.alias("fast_rules"), F.col("rule_probability").alias("fallback_rules"),
                 (1 - F.col("score")).alias("financial"))
    e = weighted_ensemble(j, {"fast_rules": 0.4, "fallback_rules": 0.4, "financial": 0.2}, threshold)
    return e.select("id", "fast_rules", "fallback_rules", "financial", "ensemble_probability",
                    "ensemble_confidence", "models_used", F.col("should_process_ensemble").alias("should_process"))


def classifier_metrics(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the rule
    scorer's decisions against final outcomes (completed = positive)."""
    t = Tables(spark, base)
    s = scored_claims(t, as_of_date(as_of, t.claims, "created_at"))
    outcome = t.claims.select(F.col("id").alias("_oid"), "processing_status")
    j = s.join(outcome, s.id == outcome._oid).filter(F.col("processing_status").isin("completed", "failed"))
    actual = F.col("processing_status") == "completed"
    pred = F.col("should_process")
    g = j.agg(F.count_if(actual & pred).alias("tp"), F.count_if(~actual & pred).alias("fp"),
              F.count_if(~actual & ~pred).alias("tn"), F.count_if(actual & ~pred).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    prec = F.when(tp + fp > 0, tp / (tp + fp))
    rec = F.when(tp + fn > 0, tp / (tp + fn))
    g = g.select("tp", "fp", "tn", "fn", F.when(n > 0, (tp + tn) / n).alias("accuracy"),
                 prec.alias("precision"), rec.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return g.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)))


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB)
# ---------------------------------------------------------------------------

_FEATURES = """dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, line_number
                                  ORDER BY updated_at DESC, charge_amount DESC NULLS LAST, procedure_code DESC NULLS LAST, units DESC NULLS LAST, rendering_provider_npi DESC NULLS LAST) AS rn FROM claim_lines) WHERE rn = 1),
r AS (SELECT claim_id, count(*) AS n, avg(CAST(coalesce(charge_amount, 0) AS DOUBLE)) AS a,
        stddev_pop(CAST(coalesce(charge_amount, 0) AS DOUBLE)) AS sd FROM dl GROUP BY 1),
f AS (SELECT c.id, c.processing_status, CAST(c.total_charges AS DOUBLE) AS total_charges, coalesce(r.n, 0) AS line_item_count,
        CAST(floor(date_diff('day', c.patient_date_of_birth, (SELECT CAST(max(created_at) AS DATE) FROM claims)) / 365) AS INTEGER)
          AS patient_age, coalesce(r.a, 0.0) AS avg_line, r.sd
      FROM claims c LEFT JOIN r ON r.claim_id = c.id),
sc AS (SELECT *, CASE WHEN total_charges > 50000 THEN 'high_charges' WHEN line_item_count = 0 THEN 'no_line_items'
                      WHEN patient_age > 120 OR patient_age < 0 THEN 'invalid_age' ELSE 'fast_rules_approval' END AS reason
       FROM f)"""

RULE_SCORING_SQL = f"""
WITH {_FEATURES}
SELECT id, reason = 'fast_rules_approval' AS should_process,
  CASE reason WHEN 'high_charges' THEN 0.9 WHEN 'no_line_items' THEN 0.95 WHEN 'invalid_age' THEN 0.8 ELSE 0.75 END
    AS confidence, reason,
  CASE WHEN reason <> 'fast_rules_approval' THEN 'ML rejection: ' || reason || ' (confidence: '
       || CASE reason WHEN 'high_charges' THEN '0.90' WHEN 'no_line_items' THEN '0.95' ELSE '0.80' END || ')' END AS message
FROM sc
"""

FINANCIAL_ANOMALY_SCORE_SQL = f"""
WITH {_FEATURES}
SELECT id, avg_line, CASE WHEN line_item_count >= 2 AND avg_line <> 0 THEN sd / avg_line ELSE 0.0 END AS cv,
  least(1.0, CASE WHEN total_charges > 100000 THEN 0.5 ELSE 0.0 END + CASE WHEN avg_line > 5000 THEN 0.3 ELSE 0.0 END
             + CASE WHEN line_item_count >= 2 AND avg_line <> 0 AND sd / avg_line > 2 THEN 0.2 ELSE 0.0 END) AS score
FROM f
"""

CLASSIFIER_METRICS_SQL = f"""
WITH {_FEATURES},
m AS (SELECT count(*) FILTER (WHERE processing_status = 'completed' AND reason = 'fast_rules_approval') AS tp,
        count(*) FILTER (WHERE processing_status = 'failed' AND reason = 'fast_rules_approval') AS fp,
        count(*) FILTER (WHERE processing_status = 'failed' AND reason <> 'fast_rules_approval') AS tn,
        count(*) FILTER (WHERE processing_status = 'completed' AND reason <> 'fast_rules_approval') AS fn
      FROM sc WHERE processing_status IN ('completed', 'failed')),
p AS (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
      FROM m)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM p
"""


def claim_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Financial, clinical-complexity, fraud and procedure-complexity scores
    per claim."""
    t = Tables(spark, base)
    return risk_scores(t.claims, t.claim_lines)
