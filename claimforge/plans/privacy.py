"""Privacy projections of claims: column encryption with key rotation,
masking for non-production copies, reversible tokens, anonymised analytics
copies, role-based column views and row scopes.

Keys never enter a query plan as literals: they are read from a one-row key
table as scalar subqueries, so ``explain`` and logs show only the subquery
reference, never the key bytes.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions import age_band, age_calendar, blank
from claimforge.plans.audit import audit_rows
from claimforge.plans.params import as_of_date
from claimforge.session import run_dir
from claimforge.sources.tables import Tables, table_path

PHI_COLUMNS = ["patient_first_name", "patient_middle_name", "patient_last_name", "patient_ssn",
               "medical_record_number", "patient_date_of_birth"]

KEY_CONF = "spark.claimforge.phi.secret.key"  # base64; Spark redacts settings named secret
OLD_KEY_CONF = "spark.claimforge.phi.secret.previous_key"
SALT_CONF = "spark.claimforge.anonymize.salt"


def _key_bytes(v) -> bytes | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        return v
    return base64.b64decode(v)


def session_keys(spark: SparkSession) -> tuple[bytes, bytes | None]:
    """Current and previous key from the session's secret settings; a fresh
    random key (this run only) when none is configured."""
    cur = _key_bytes(spark.conf.get(KEY_CONF, None)) or os.urandom(32)
    old = _key_bytes(spark.conf.get(OLD_KEY_CONF, None))
    return cur, old


def key_columns(spark: SparkSession, key: bytes, old_key: bytes | None = None) -> tuple[Column, Column]:
    """The current and previous key as scalar-subquery columns."""
    keys = spark.createDataFrame([(bytearray(key), bytearray(old_key) if old_key else None)],
                                 "k binary, k_old binary")
    return keys.select("k").scalar(), keys.select("k_old").scalar()


def _as_text(c: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd") if c == "patient_date_of_birth" else F.col(c)


def encrypt_phi(spark: SparkSession, claims: DataFrame, key: bytes, columns=PHI_COLUMNS) -> DataFrame:
    """Replace each PHI column by ``<name>_encrypted`` (AES-GCM, fresh IV per
    value); nulls stay null."""
    k, _ = key_columns(spark, key)
    enc = [F.when(F.col(c).isNotNull(), F.aes_encrypt(_as_text(c).cast("binary"), k, F.lit("GCM")))
           .alias(f"{c}_encrypted") for c in columns]
    keep = [c for c in claims.columns if c not in columns]
    return claims.select(*keep, *enc)


def decrypt_phi(spark: SparkSession, enc: DataFrame, key: bytes, old_key: bytes | None = None,
                columns=PHI_COLUMNS) -> DataFrame:
    """Decrypt ``<name>_encrypted`` columns, trying the current key first and
    the previous one second."""
    k, k_old = key_columns(spark, key, old_key)

    def dec(c):
        e = F.col(f"{c}_encrypted")
        first = F.try_aes_decrypt(e, k, F.lit("GCM"))
        if old_key is None:
            return first.cast("string").alias(c)
        return F.coalesce(first, F.try_aes_decrypt(e, k_old, F.lit("GCM"))).cast("string").alias(c)

    keep = [c for c in enc.columns if not c.endswith("_encrypted")]
    return enc.select(*keep, *[dec(c) for c in columns])


def phi_encryption(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Encrypt the PHI columns, write the encrypted table (no plain PHI), read
    it back and return the decrypted round trip per claim."""
    key, old = session_keys(spark)
    c = Tables(spark, base).claims
    out_dir = out_dir or run_dir(spark, "phi_encrypted")
    encrypt_phi(spark, c, key).write.mode("overwrite").parquet(out_dir)
    back = decrypt_phi(spark, spark.read.parquet(out_dir), key, old)
    return back.select("id", *PHI_COLUMNS)


def _last4(c: str, prefix: str = "") -> Column:
    v = F.col(c)
    tail = F.when(F.length(v) >= 4, F.substring(v, -4, 4)).otherwise(F.lit("0000"))
    return F.when(v.isNull() | (v == ""), v).otherwise(F.concat(F.lit(prefix), tail))


def mask_phi(claims: DataFrame) -> DataFrame:
    def keep_empty(c, masked):
        v = F.col(c)
        return F.when(v.isNull() | (v == ""), v).otherwise(masked)

    return claims.select(
        "id",
        keep_empty("patient_first_name", F.lit("Patient")).alias("patient_first_name"),
        keep_empty("patient_middle_name", F.lit("X")).alias("patient_middle_name"),
        _last4("patient_last_name").alias("patient_last_name"),
        _last4("patient_ssn", "XXX-XX-").alias("patient_ssn"),
        _last4("medical_record_number", "MRN").alias("medical_record_number"),
        F.trunc("patient_date_of_birth", "year").alias("patient_date_of_birth"))


def phi_masking(spark: SparkSession, base: str) -> DataFrame:
    """Masked patient identifiers for non-production copies."""
    return mask_phi(Tables(spark, base).claims)


TOKEN_FIELDS = ["patient_ssn", "medical_record_number", "patient_account_number"]
# Roles allowed to turn tokens back into values.
DETOKENIZE_ROLES = ["admin", "compliance_officer", "billing_manager"]


def tokenize(spark: SparkSession, claims: DataFrame, key: bytes, fields=TOKEN_FIELDS) -> DataFrame:
    """Reversible tokens 'TOK_' + hex(AES-GCM of {field, value})."""
    k, _ = key_columns(spark, key)
    tok = [F.when(F.col(f).isNotNull(), F.concat(F.lit("TOK_"), F.hex(F.aes_encrypt(
        F.to_json(F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))).cast("binary"),
        k, F.lit("GCM"))))).alias(f"{f}_token") for f in fields]
    return claims.select("id", *tok)


def detokenize(spark: SparkSession, tokens: DataFrame, key: bytes, role: str, fields=TOKEN_FIELDS) -> DataFrame:
    allowed = role in DETOKENIZE_ROLES
    k, _ = key_columns(spark, key)

    def restore(f):
        t = F.col(f"{f}_token")
        raw = F.try_aes_decrypt(F.unhex(F.right(t, F.length(t) - 4)), k, F.lit("GCM")).cast("string")
        val = F.get_json_object(raw, "$.value")
        return (val if allowed else F.lit(None).cast("string")).alias(f)

    return tokens.select("id", *[F.col(f"{f}_token") for f in fields], *[restore(f) for f in fields])


def phi_tokenization(spark: SparkSession, base: str, role: str = "admin") -> DataFrame:
    """Tokens for the identifiers of every claim and, for an authorised role,
    the restored values (null for other roles), with a round-trip flag."""
    key, _ = session_keys(spark)
    c = Tables(spark, base).claims
    d = detokenize(spark, tokenize(spark, c, key), key, role)
    orig = c.select(F.col("id").alias("_id"), *[F.col(f).alias(f"_o_{f}") for f in TOKEN_FIELDS])
    j = d.join(orig, d.id == orig._id)
    ok = F.lit(True)
    for f in TOKEN_FIELDS:
        ok = ok & F.col(f).eqNullSafe(F.col(f"_o_{f}"))
    return j.select("id", *[f"{f}_token" for f in TOKEN_FIELDS], *TOKEN_FIELDS, ok.alias("round_trip_ok"))


def salted_hash(c: str, salt: str) -> Column:
    v = F.col(c)
    return F.when(v.isNotNull(), F.substring(F.sha2(F.concat(v, F.lit(":" + salt)), 256), 1, 16))


def anonymize(claims: DataFrame, as_of, salt: str) -> DataFrame:
    age = age_calendar("patient_date_of_birth", F.lit(as_of).cast("date"))
    return claims.select("id", "claim_id", "total_charges", age_band(age).alias("age_group"),
                         salted_hash("facility_id", salt).alias("facility_hash"),
                         salted_hash("billing_provider_npi", salt).alias("provider_hash"))


def anonymize_claims(spark: SparkSession, base: str, as_of=None, salt: str | None = None) -> DataFrame:
    """Analytics copy without direct identifiers: age bands and salted
    SHA-256 prefixes for facility and provider."""
    c = Tables(spark, base).claims
    d = as_of_date(as_of, c, "created_at")
    salt = salt if salt is not None else spark.conf.get(SALT_CONF, "claimforge")
    return anonymize(c, d, salt)


# Roles that may see PHI, and whether they must state a justification.
ROLE_PHI = {
    "admin": (True, False), "physician": (True, False), "nurse": (True, True),
    "billing_manager": (True, True), "billing_specialist": (True, True), "compliance_officer": (True, True),
    "auditor": (True, True), "claims_processor": (True, True), "analyst": (False, False), "viewer": (False, False), "system": (False, False),
}
VIEW_PHI = ["patient_first_name", "patient_middle_name", "patient_last_name", "patient_date_of_birth",
            "patient_ssn", "medical_record_number", "patient_account_number"]
VIEW_COLUMNS = ["id", "claim_id", "facility_id", "processing_status", "total_charges", "insurance_type",
                "primary_diagnosis_code", "created_at"]


def role_view(claims: DataFrame, role: str, justification: str | None = None) -> DataFrame:
    may, needs = ROLE_PHI.get(role, (False, False))
    visible = may and (not needs or bool(justification and justification.strip()))
    phi = [F.col(c) if visible else F.lit(None).cast(claims.schema[c].dataType) for c in VIEW_PHI]
    return claims.select(*VIEW_COLUMNS, *[p.alias(c) for p, c in zip(phi, VIEW_PHI)],
                         F.lit(visible).alias("phi_visible"))


def role_column_view(spark: SparkSession, base: str, role: str = "analyst",
                     justification: str | None = None) -> DataFrame:
    """Claims projected for a role: PHI columns are null unless the role may
    see PHI and (where required) a justification is supplied."""
    return role_view(Tables(spark, base).claims, role, justification)


def row_scope(claims: DataFrame, facilities: DataFrame, scope: str, scope_id=None) -> DataFrame:
    if scope == "system":
        return claims.select("id", "facility_id")
    if scope == "facility":
        visible = facilities.filter(F.col("facility_id") == F.lit(scope_id)).select(F.col("facility_id").alias("_f"))
    elif scope == "organization":
        visible = facilities.filter(F.col("organization_id") == F.lit(scope_id).cast("int")) \
            .select(F.col("facility_id").alias("_f"))
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return claims.join(F.broadcast(visible), claims.facility_id == visible._f, "left_semi").select("id", "facility_id")


def role_row_scope(spark: SparkSession, base: str, scope: str = "system", scope_id=None) -> DataFrame:
    """Claims visible to a user with facility, organisation or system scope
    (claims of unknown facilities only under system scope)."""
    t = Tables(spark, base)
    return row_scope(t.claims, t.facilities, scope, scope_id)


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB)
# ---------------------------------------------------------------------------

def _mask_sql(c: str, prefix: str = "") -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN {c} "
            f"ELSE '{prefix}' || CASE WHEN length({c}) >= 4 THEN right({c}, 4) ELSE '0000' END END")


PHI_MASKING_SQL = f"""
SELECT id,
  CASE WHEN patient_first_name IS NULL OR patient_first_name = '' THEN patient_first_name ELSE 'Patient' END
    AS patient_first_name,
  CASE WHEN patient_middle_name IS NULL OR patient_middle_name = '' THEN patient_middle_name ELSE 'X' END
    AS patient_middle_name,
  {_mask_sql('patient_last_name')} AS patient_last_name, {_mask_sql('patient_ssn', 'XXX-XX-')} AS patient_ssn,
  {_mask_sql('medical_record_number', 'MRN')} AS medical_record_number,
  CAST(date_trunc('year', patient_date_of_birth) AS DATE) AS patient_date_of_birth
FROM claims
"""

ANONYMIZE_CLAIMS_SQL = """
WITH a AS (SELECT *, (SELECT CAST(max(created_at) AS DATE) FROM claims) AS d FROM claims),
b AS (SELECT *, year(d) - year(patient_date_of_birth)
        - CASE WHEN month(d) < month(patient_date_of_birth)
                 OR (month(d) = month(patient_date_of_birth) AND day(d) < day(patient_date_of_birth)) THEN 1 ELSE 0 END AS age
      FROM a)
SELECT id, claim_id, total_charges,
  CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39'
       WHEN age < 50 THEN '40-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group,
  substr(sha256(facility_id || ':claimforge'), 1, 16) AS facility_hash,
  CASE WHEN billing_provider_npi IS NOT NULL THEN substr(sha256(billing_provider_npi || ':claimforge'), 1, 16) END
    AS provider_hash
FROM b
"""

ROLE_ROW_SCOPE_SQL = "SELECT id, facility_id FROM claims"


# Patient columns that claims processing cannot do without.
NECESSARY = ["medical_record_number", "patient_first_name", "patient_last_name", "patient_date_of_birth", "patient_ssn",
             "patient_account_number"]


def patient_columns(claims: DataFrame) -> list[str]:
    """Columns that hold patient data by their name, also such as were added later."""
    return [c for c in claims.columns if "patient" in c.lower() or "ssn" in c.lower() or c == "medical_record_number"]


def minimisation_report(claims: DataFrame, reads: DataFrame) -> DataFrame:
    """Per patient column of ``claims``: whether it is needed, in how many rows it is
    stored, and who read it, from ``reads`` (audit rows, one per event)."""
    columns = patient_columns(claims)

    def stored(c: str) -> Column:
        held = F.col(c).isNotNull()
        return F.count_if(held & (F.trim(c) != "") if claims.schema[c].dataType.typeName() == "string" else held)

    held = claims.agg(*[stored(c).alias(c) for c in columns]).unpivot([], columns, "column_name", "stored_rows")
    seen = reads.filter("accessed_phi").select("user_id", "created_at", F.explode(F.array_distinct("phi_fields_accessed")).alias("_field"))
    used = seen.groupBy("_field").agg(F.count("*").alias("reads"), F.countDistinct("user_id").alias("users"), F.max("created_at").alias("last_read"))
    necessary = F.col("column_name").isin(NECESSARY)
    return held.join(used, F.col("column_name") == F.col("_field"), "left").select(
        "column_name", necessary.alias("necessary"), "stored_rows", F.coalesce("reads", F.lit(0)).alias("reads"),
        F.coalesce("users", F.lit(0)).alias("users"), "last_read", (~necessary & (F.col("stored_rows") > 0)).alias("violation"))


def phi_minimisation_report(spark: SparkSession, base: str) -> DataFrame:
    """Check that claims keep only necessary patient data.  The columns come from the
    stored table, not from the declared ones."""
    return minimisation_report(spark.read.parquet(table_path(base, "claims")), audit_rows(spark, base))
