"""Audit and access analytics: PHI read counts, sessions, login lockouts,
the API rate limiter replay, rapid-access and new-address signals, hourly
access profiles, endpoint statistics, log classification, row integrity
hashes and compliance checks.  Audit copies (equal id) count once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions import blank, seconds_between
from claimforge.operators.dedup import earliest_per_key
from claimforge.operators.timeline import (HOUR_US, previous_value, running_max, trailing_count,
                                           with_time)
from claimforge.plans.params import as_of_ts, ts_lit
from claimforge.session import run_dir
from claimforge.sources.tables import Tables

CONTEXT = "struct<endpoint:string,status:int,duration_ms:double>"


def audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows with exact copies (equal id) counted once."""
    return earliest_per_key(Tables(spark, base).audit_logs, ["id"], ["created_at"])


def _ctx(c: str = "additional_context"):
    return F.from_json(F.col(c), CONTEXT)


def audit_phi_analytics(spark: SparkSession, base: str) -> DataFrame:
    """PHI reads by role, action and field: reads, users, unjustified reads
    and denied requests."""
    a = audit_rows(spark, base).filter(F.col("accessed_phi"))
    fields = F.when(F.size(F.coalesce("phi_fields_accessed", F.array())) > 0, F.col("phi_fields_accessed")) \
        .otherwise(F.array(F.lit("none")))
    x = a.select("user_role", "action_type", "user_id", "business_justification",
                 _ctx().status.alias("_status"), F.explode(fields).alias("phi_field"))
    return x.groupBy("user_role", "action_type", "phi_field").agg(
        F.count(F.lit(1)).alias("reads"), F.countDistinct("user_id").alias("users"),
        F.count_if(blank("business_justification")).alias("unjustified"),
        F.count_if(F.col("_status").isin(401, 403)).alias("denied"))


# Session length buckets in minutes.
SESSION_BUCKETS = [1, 5, 15, 30, 60, 120, 240, 480]


def user_sessions(spark: SparkSession, base: str, gap_hours: int = 8) -> DataFrame:
    """Sessions of each user's activity closed by more than ``gap_hours`` of
    inactivity (a gap of exactly that length stays in the session)."""
    a = audit_rows(spark, base).select("id", "user_id", "created_at")
    x = with_time(a, "created_at", 24 * HOUR_US).withColumnRenamed("id", "_rid")
    x = previous_value(x, ["user_id"], "_us", "_prev_us")
    starts = F.col("_prev_us").isNull() | ((F.col("_us") - F.col("_prev_us")) > gap_hours * HOUR_US)
    x = x.withColumn("_start", F.when(starts, F.col("_us")))
    x = running_max(x, ["user_id"], "_start", "_session")
    g = x.groupBy("user_id", "_session").agg(F.min("created_at").alias("session_start"),
                                             F.max("created_at").alias("session_end"),
                                             F.count(F.lit(1)).alias("events"))
    dur = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    mins = seconds_between("session_start", "session_end") / 60.0
    bucket = F.lit("+Inf")
    for e in reversed(SESSION_BUCKETS):
        bucket = F.when(mins <= e, F.lit(str(e))).otherwise(bucket)
    return g.select("user_id", "session_start", "session_end", "events", dur.alias("duration_seconds"),
                    bucket.alias("bucket"))


def login_lockout(spark: SparkSession, base: str, attempts: int = 5, minutes: int = 30) -> DataFrame:
    """Moments when a user reaches ``attempts`` failed logins within
    ``minutes`` and would be locked out."""
    a = audit_rows(spark, base).filter(F.col("action_type") == "LOGIN_FAILED").select("id", "user_id", "created_at")
    span = minutes * 60 * 1_000_000
    x = with_time(a, "created_at", max(span, HOUR_US)).withColumnRenamed("id", "_rid")
    x = trailing_count(x, ["user_id"], span, max(span, HOUR_US), "attempts")
    x = previous_value(x, ["user_id"], "attempts", "_prev")
    hit = (F.col("attempts") >= attempts) & (F.col("_prev").isNull() | (F.col("_prev") < attempts))
    return x.filter(hit).select("user_id", F.col("created_at").alias("locked_at"),
                                F.col("attempts").cast("bigint"),
                                (F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))).alias("locked_until"))


# Rate-limit rules by endpoint prefix: (prefix, per minute, per hour, burst); first match wins.
RATE_RULES = [("/api/v1/claims", 60, 1000, 10)]
DEFAULT_RATE = (30, 500, 5)


def request_rate_limit(spark: SparkSession, base: str) -> DataFrame:
    """Replay the rate limiter per client address: calendar-minute and
    calendar-hour positions, the sliding one-minute count and the block
    decision.  Counters are partitioned by (client, minute/hour), the
    sliding count by (client, minute bucket) with a one-bucket halo."""
    a = audit_rows(spark, base).select("id", F.col("ip_address").alias("client"), "created_at",
                                       _ctx().endpoint.alias("endpoint"))
    per_min, per_hour, burst = (F.lit(DEFAULT_RATE[0]), F.lit(DEFAULT_RATE[1]), F.lit(DEFAULT_RATE[2]))
    for prefix, m, h, b in reversed(RATE_RULES):
        hit = F.coalesce(F.col("endpoint").startswith(prefix), F.lit(False))
        per_min, per_hour, burst = (F.when(hit, m).otherwise(per_min), F.when(hit, h).otherwise(per_hour),
                                    F.when(hit, b).otherwise(burst))
    a = a.select("*", per_min.alias("_pm"), per_hour.alias("_ph"), burst.alias("_burst"))
    minute = F.date_trunc("minute", "created_at")
    hour = F.date_trunc("hour", "created_at")
    x = a.withColumn("minute_count", F.row_number().over(
        Window.partitionBy("client", minute).orderBy("created_at", "id")).cast("bigint"))
    x = x.withColumn("hour_count", F.row_number().over(
        Window.partitionBy("client", hour).orderBy("created_at", "id")).cast("bigint"))
    span = 60 * 1_000_000
    x = with_time(x, "created_at", span).withColumn("_rid", F.col("id"))
    x = trailing_count(x, ["client"], span, span, "sliding_count")
    blocked = (F.col("minute_count") > F.col("_pm") + F.col("_burst")) | (F.col("hour_count") > F.col("_ph"))
    return x.select("id", "client", "created_at", "minute_count", "hour_count",
                    F.col("sliding_count").cast("bigint"), blocked.alias("blocked"))


def rapid_phi_access(spark: SparkSession, base: str, span_seconds: int = 60, limit: int = 20) -> DataFrame:
    """Signals: a user's PHI reads within ``span_seconds`` exceeding
    ``limit`` (first row of each burst), and logins from an address never
    seen before for that user (first row per user excluded)."""
    a = audit_rows(spark, base)
    span = span_seconds * 1_000_000
    bucket = max(span, HOUR_US)
    phi = with_time(a.filter(F.col("accessed_phi")).select("id", "user_id", "created_at"), "created_at", bucket) \
        .withColumnRenamed("id", "_rid")
    phi = trailing_count(phi, ["user_id"], span, bucket, "reads")
    phi = previous_value(phi, ["user_id"], "reads", "_prev")
    rapid = phi.filter((F.col("reads") > limit) & (F.col("_prev").isNull() | (F.col("_prev") <= limit))) \
        .select(F.col("_rid").alias("id"), "user_id", "created_at", F.lit("rapid_access").alias("signal"),
                F.col("reads").cast("bigint").alias("value"))
    first_ip = a.groupBy("user_id", "ip_address").agg(F.min(F.struct("created_at", "id")).alias("_f"))
    first_user = a.groupBy(F.col("user_id").alias("_u")).agg(F.min(F.struct("created_at", "id")).alias("_fu"))
    firsts = first_ip.join(first_user, first_ip.user_id == first_user._u, "inner") \
        .filter(F.col("_f") != F.col("_fu")) \
        .select(F.col("_f.id").alias("id"), "user_id", F.col("_f.created_at").alias("created_at"),
                F.lit("new_ip").alias("signal"), F.lit(1).cast("bigint").alias("value"))
    return rapid.unionByName(firsts)


def access_hour_profile(spark: SparkSession, base: str, as_of=None, recent_days: int = 7) -> DataFrame:
    """Hour-of-day profile per action type: peak hours overall and in the
    last week before ``as_of`` (count > 1.5 x the mean of the 24 hourly
    counts), and their Jaccard overlap."""
    a = audit_rows(spark, base)
    now = as_of_ts(as_of, a, "created_at")
    a = a.filter(F.col("created_at") < ts_lit(now))
    recent = F.col("created_at") >= ts_lit(now - dt.timedelta(days=recent_days))
    g = a.groupBy("action_type", F.hour("created_at").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("r"))
    p = g.groupBy("action_type").agg(F.collect_list(F.struct("h", "n", "r")).alias("hs"),
                                     F.sum("n").alias("tn"), F.sum("r").alias("tr"))
    peak = F.array_sort(F.transform(F.filter("hs", lambda x: x.n > 1.5 * F.col("tn") / 24.0), lambda x: x.h))
    rpeak = F.array_sort(F.transform(F.filter("hs", lambda x: x.r > 1.5 * F.col("tr") / 24.0), lambda x: x.h))
    p = p.select("action_type", peak.alias("peak_hours"), rpeak.alias("recent_peaks"))
    uni = F.size(F.array_union("peak_hours", "recent_peaks"))
    return p.select("action_type", "peak_hours", "recent_peaks",
                    F.when(uni > 0, F.size(F.array_intersect("peak_hours", "recent_peaks")) / uni)
                    .otherwise(0.0).alias("jaccard"))


def api_endpoint_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint: calls, mean/max duration, server errors, rating and
    findings for slow and frequent endpoints."""
    a = audit_rows(spark, base).select(_ctx().alias("c"))
    a = a.filter(F.col("c.endpoint").isNotNull() & F.col("c.duration_ms").isNotNull())
    g = a.groupBy(F.col("c.endpoint").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("executions"), F.avg("c.duration_ms").alias("avg_ms"),
        F.max("c.duration_ms").cast("bigint").alias("max_ms"),
        F.count_if(F.col("c.status") >= 500).alias("error_calls"))
    avg = F.col("avg_ms")
    rating = (F.when(avg < 50, "excellent").when(avg < 200, "good").when(avg < 1000, "fair")
              .when(avg < 5000, "poor").otherwise("critical"))
    findings = F.array_compact(F.array(
        F.when(avg > 5000, F.lit("slow_high")).when(avg > 1000, F.lit("slow")),
        F.when((F.col("executions") > 100) & (avg > 100), F.lit("frequent"))))
    return g.select("endpoint", "executions", "avg_ms", "max_ms", "error_calls", rating.alias("rating"),
                    findings.alias("findings"))


# Words that mark a log entry as security-related.
SECURITY_KEYWORDS = ["unauthorized", "forbidden", "authentication", "permission", "csrf", "xss",
                     "injection", "malicious", "suspicious", "blocked", "rate limit", "abuse"]


def log_error_classification(spark: SparkSession, base: str) -> DataFrame:
    """Treat each audit row as a log entry (message = description, context =
    request context): level from the outcome (server error 'error', client
    error or failed login 'warn', else 'info'), security flag from the
    keyword list, and the log routes it goes to."""
    a = audit_rows(spark, base)
    status = _ctx().status
    level = (F.when(status >= 500, "error")
             .when((status >= 400) | (F.col("action_type") == "LOGIN_FAILED"), "warn").otherwise("info"))
    text = F.lower(F.concat_ws(" ", F.col("action_description"), F.coalesce("additional_context", F.lit(""))))
    sec = F.lit(False)
    for k in SECURITY_KEYWORDS:
        sec = sec | text.contains(k)
    route = F.when(level == "error", F.lit("frontend_error")).when(level == "warn", F.lit("frontend_warning")) \
        .otherwise(F.lit("frontend_info"))
    routes = F.when(sec & level.isin("error", "warn"), F.array(route, F.lit("security"))).otherwise(F.array(route))
    return a.select("id", "created_at", "user_id", "action_type", level.alias("level"),
                    sec.alias("security_related"), routes.alias("routes"))


HASH_FIELDS = ["action_type", "created_at", "id", "ip_address", "resource_id", "resource_type", "user_id"]


def _json_str(c):
    esc = F.col(c) if not isinstance(c, str) else F.col(c)
    for a, b in [("\\\\", "\\\\\\\\"), ('"', '\\\\"'), ("\n", "\\\\n"), ("\r", "\\\\r"), ("\t", "\\\\t"),
                 ("\b", "\\\\b"), ("\f", "\\\\f")]:
        esc = F.regexp_replace(esc, a, b)
    rare = [chr(i) for i in range(32) if chr(i) not in "\n\r\t\b\f"]
    coded = esc
    for c0 in rare:
        coded = F.replace(coded, F.lit(c0), F.lit(f"\\u{ord(c0):04x}"))
    esc = F.when(esc.rlike("[\\x00-\\x1F]"), coded).otherwise(esc)
    return F.concat(F.lit('"'), esc, F.lit('"'))


def row_hash():
    """SHA-256 hex of the row's JSON (sorted keys, ', ' and ': ' separators,
    null as null, non-ASCII kept)."""
    parts = []
    for k in HASH_FIELDS:
        if k == "id":
            v = F.col("id").cast("string")
        elif k == "created_at":
            v = F.concat(F.lit('"'), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit('"'))
        else:
            v = _json_str(k)
        parts.append(F.concat(F.lit(f'"{k}": '), F.coalesce(v, F.lit("null"))))
    body = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    return F.sha2(body, 256)


def row_integrity_hashes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store a tamper-evident hash with every audit row, then verify the
    stored rows against a recomputation."""
    a = Tables(spark, base).audit_logs
    out_dir = out_dir or run_dir(spark, "audit_hashes")
    a.withColumn("row_hash", row_hash()).write.mode("overwrite").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    return stored.select("id", F.col("row_hash").alias("hash"), (F.col("row_hash") == row_hash()).alias("verified"))


def compliance_checks(spark: SparkSession, base: str) -> DataFrame:
    """Compliance checks with violations, severity and pass flag, plus an
    overall score row (passed checks / checks x 100).  Each check is one
    global aggregate over its table; the checks are unioned."""
    t = Tables(spark, base)
    c = t.claims
    a = audit_rows(spark, base)
    ctx = _ctx()

    def check(df, name, category, severity, violations, checked):
        return df.agg(F.lit(name).alias("check"), F.lit(category).alias("category"),
                      F.lit(severity).alias("severity"), violations.cast("bigint").alias("violations"),
                      checked.cast("bigint").alias("checked"))

    n = F.count(F.lit(1))
    ssn_plain = F.coalesce(F.col("patient_ssn").rlike(r"^\d{3}-?\d{2}-?\d{4}$"), F.lit(False))
    days = a.select(F.to_date("created_at").alias("d")).distinct()
    parts = [
        check(c, "unencrypted_ssn", "encryption", "critical", F.count_if(ssn_plain), n),
        check(c, "unencrypted_birth_dates", "encryption", "high", F.count_if(F.col("patient_date_of_birth").isNotNull()), n),
        check(c, "unencrypted_record_numbers", "encryption", "high", F.count_if(~blank("medical_record_number")), n),
        check(a, "unjustified_phi_reads", "access", "high",
              F.count_if(F.col("accessed_phi") & blank("business_justification")), F.count_if(F.col("accessed_phi"))),
        check(a, "denied_requests", "access", "medium", F.count_if(ctx.status.isin(401, 403)), n),
        check(a, "failed_logins", "authentication", "medium", F.count_if(F.col("action_type") == "LOGIN_FAILED"), n),
        check(days, "audit_gap_days", "audit", "high",
              F.datediff(F.max("d"), F.min("d")) + 1 - n, F.datediff(F.max("d"), F.min("d")) + 1),
    ]
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    x = x.select("check", "category", "severity", "violations", "checked", (F.col("violations") == 0).alias("passed"))
    score = x.agg(F.lit("overall_score").alias("check"), F.lit("summary").alias("category"),
                  F.lit("info").alias("severity"), F.lit(None).cast("bigint").alias("violations"),
                  F.count(F.lit(1)).cast("bigint").alias("checked"), F.lit(None).cast("boolean").alias("passed"),
                  (F.count_if("passed") * 100.0 / F.count(F.lit(1))).alias("score"))
    return x.withColumn("score", F.lit(None).cast("double")).unionByName(score)


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB)
# ---------------------------------------------------------------------------

_AUDIT = """a AS (SELECT *, CASE WHEN json_valid(additional_context)
                           THEN TRY_CAST(json_extract_string(additional_context, '$.status') AS INTEGER) END AS status
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM audit_logs) WHERE rn = 1)"""

AUDIT_PHI_ANALYTICS_SQL = f"""
WITH {_AUDIT},
x AS (SELECT user_role, action_type, user_id, business_justification, status,
        unnest(CASE WHEN len(coalesce(phi_fields_accessed, [])) > 0 THEN phi_fields_accessed ELSE ['none'] END) AS phi_field
      FROM a WHERE accessed_phi)
SELECT user_role, action_type, phi_field, count(*) AS reads, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE business_justification IS NULL OR trim(business_justification) = '') AS unjustified,
  count(*) FILTER (WHERE status IN (401, 403)) AS denied
FROM x GROUP BY 1, 2, 3
"""

LOGIN_LOCKOUT_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM audit_logs)
           WHERE rn = 1 AND action_type = 'LOGIN_FAILED'),
c AS (SELECT id, user_id, created_at,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at)
                       RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW) AS attempts FROM f),
p AS (SELECT *, lag(attempts) OVER (PARTITION BY user_id ORDER BY created_at, id) AS prev FROM c)
SELECT user_id, created_at AS locked_at, attempts, created_at + INTERVAL 30 MINUTE AS locked_until
FROM p WHERE attempts >= 5 AND (prev IS NULL OR prev < 5)
"""

USER_SESSIONS_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM audit_logs) WHERE rn = 1),
g AS (SELECT user_id, created_at,
        CASE WHEN lag(created_at) OVER w IS NULL
               OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > CAST(28800000000 AS BIGINT) THEN 1 ELSE 0 END AS st
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g),
t AS (SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events FROM s
      GROUP BY user_id, sid)
SELECT user_id, session_start, session_end, events,
  CAST(floor((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS BIGINT) AS duration_seconds,
  CASE WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 1 THEN '1'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 5 THEN '5'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 15 THEN '15'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 30 THEN '30'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 60 THEN '60'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 120 THEN '120'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 240 THEN '240'
       WHEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 <= 480 THEN '480' ELSE '+Inf' END AS bucket
FROM t
"""

REQUEST_RATE_LIMIT_SQL = f"""
WITH {_AUDIT},
r AS (SELECT id, ip_address AS client, created_at,
        CASE WHEN json_valid(additional_context) THEN json_extract_string(additional_context, '$.endpoint') END AS ep FROM a),
q AS (SELECT *, CASE WHEN starts_with(ep, '/api/v1/claims') THEN 60 ELSE 30 END AS pm,
        CASE WHEN starts_with(ep, '/api/v1/claims') THEN 1000 ELSE 500 END AS ph,
        CASE WHEN starts_with(ep, '/api/v1/claims') THEN 10 ELSE 5 END AS burst,
        row_number() OVER (PARTITION BY client, date_trunc('minute', created_at) ORDER BY created_at, id) AS minute_count,
        row_number() OVER (PARTITION BY client, date_trunc('hour', created_at) ORDER BY created_at, id) AS hour_count,
        count(*) OVER (PARTITION BY client ORDER BY epoch_us(created_at)
                       RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS sliding_count
      FROM r)
SELECT id, client, created_at, minute_count, hour_count, sliding_count,
  minute_count > pm + burst OR hour_count > ph AS blocked
FROM q
"""

RAPID_PHI_ACCESS_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM audit_logs) WHERE rn = 1),
p AS (SELECT id, user_id, created_at,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
          AS reads
      FROM a WHERE accessed_phi),
p2 AS (SELECT *, lag(reads) OVER (PARTITION BY user_id ORDER BY created_at, id) AS prev FROM p),
fi AS (SELECT user_id, ip_address, arg_min(id, (created_at, id)) AS id, min(created_at) AS created_at
       FROM a GROUP BY 1, 2),
fu AS (SELECT user_id, arg_min(id, (created_at, id)) AS first_id FROM a GROUP BY 1)
SELECT id, user_id, created_at, 'rapid_access' AS signal, reads AS value FROM p2
WHERE reads > 20 AND (prev IS NULL OR prev <= 20)
UNION ALL
SELECT fi.id, fi.user_id, fi.created_at, 'new_ip', 1 FROM fi JOIN fu ON fu.user_id = fi.user_id WHERE fi.id <> fu.first_id
"""

ACCESS_HOUR_PROFILE_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM audit_logs)
           WHERE rn = 1 AND created_at < (SELECT max(created_at) FROM audit_logs)),
h AS (SELECT action_type, hour(created_at) AS hr, count(*) AS n,
        count(*) FILTER (WHERE created_at >= (SELECT max(created_at) FROM audit_logs) - INTERVAL 7 DAY) AS r
      FROM a GROUP BY 1, 2),
t AS (SELECT action_type, sum(n) AS tn, sum(r) AS tr FROM h GROUP BY 1),
p AS (SELECT h.action_type,
        coalesce(list(hr ORDER BY hr) FILTER (WHERE n > 1.5 * tn / 24.0), []) AS peak_hours,
        coalesce(list(hr ORDER BY hr) FILTER (WHERE r > 1.5 * tr / 24.0), []) AS recent_peaks
      FROM h JOIN t USING (action_type) GROUP BY 1)
SELECT action_type, peak_hours, recent_peaks,
  CASE WHEN len(list_distinct(list_concat(peak_hours, recent_peaks))) > 0
       THEN len(list_intersect(peak_hours, recent_peaks)) / len(list_distinct(list_concat(peak_hours, recent_peaks)))
       ELSE 0.0 END AS jaccard
FROM p
"""

API_ENDPOINT_STATS_SQL = f"""
WITH {_AUDIT},
r AS (SELECT json_extract_string(additional_context, '$.endpoint') AS endpoint,
        TRY_CAST(json_extract(additional_context, '$.duration_ms') AS DOUBLE) AS d, status
      FROM a WHERE json_valid(additional_context)
        AND json_type(additional_context, '$.endpoint') = 'VARCHAR'
        AND json_type(additional_context, '$.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
g AS (SELECT endpoint, count(*) AS executions, avg(d) AS avg_ms, CAST(max(d) AS BIGINT) AS max_ms,
        count(*) FILTER (WHERE status >= 500) AS error_calls FROM r GROUP BY 1)
SELECT *, CASE WHEN avg_ms < 50 THEN 'excellent' WHEN avg_ms < 200 THEN 'good' WHEN avg_ms < 1000 THEN 'fair'
               WHEN avg_ms < 5000 THEN 'poor' ELSE 'critical' END AS rating,
  list_filter([CASE WHEN avg_ms > 5000 THEN 'slow_high' WHEN avg_ms > 1000 THEN 'slow' END,
               CASE WHEN executions > 100 AND avg_ms > 100 THEN 'frequent' END], lambda x: x IS NOT NULL) AS findings
FROM g
"""
