"""Answering claim lookups: patient data only for entitled users, and an audit row
for every answer that shows it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions import blank
from claimforge.operators.dedup import latest_per_key
from claimforge.operators.upsert import insert_missing
from claimforge.plans.params import ts_lit
from claimforge.session import names_in
from claimforge.sources import writers
from claimforge.sources.schemas import AUDIT_LOGS

# Roles that always see patient data, and roles that see it with a justification.
ALWAYS = ["super_admin", "admin", "claims_manager"]
JUSTIFIED = ["claims_processor", "medical_reviewer", "compliance_officer", "auditor"]
PATIENT_COLUMNS = ["patient_first_name", "patient_last_name", "patient_date_of_birth"]
CLAIM_COLUMNS = ["facility_id", "processing_status", "total_charges"]


def answer_lookups(claims: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each row of ``lookups`` (``lookup_id``, ``claim_number``, ``user_role``,
    ``business_justification`` and others) with its ``outcome`` and the newest claim of
    that number; patient columns are null unless the outcome is 'full'."""
    found = latest_per_key(claims.select("claim_id", "created_at", "id", *CLAIM_COLUMNS, *PATIENT_COLUMNS), ["claim_id"], ["created_at", "id"])
    role = F.col("user_role")
    entitled = role.isin(ALWAYS) | role.isin(JUSTIFIED) & ~blank("business_justification")
    outcome = F.when(F.col("claim_pk").isNull(), "not_found").when(F.coalesce(entitled, F.lit(False)), "full").otherwise("masked")
    joined = lookups.join(found.withColumnsRenamed({"id": "claim_pk", "created_at": "_created"}), F.col("claim_number") == F.col("claim_id"), "left")
    return joined.withColumn("outcome", outcome).select(
        *lookups.columns, "outcome", "claim_pk", *CLAIM_COLUMNS,
        *[F.when(F.col("outcome") == "full", F.col(c)).alias(c) for c in PATIENT_COLUMNS])


def read_records(answers: DataFrame, now: dt.datetime) -> DataFrame:
    """One audit row for each answer that shows patient data.  Its id follows from the
    lookup, so answering a lookup again gives the same row."""
    values = {
        "id": F.xxhash64(F.lit("patient data of a claim lookup"), "lookup_id"), "action_type": F.lit("VIEW_PHI"),
        "action_description": F.concat(F.lit("patient data of claim "), "claim_number"), "user_id": F.col("user_id"),
        "user_name": F.col("user_name"), "user_role": F.col("user_role"), "resource_type": F.lit("claim"),
        "resource_id": F.col("claim_number"), "accessed_phi": F.lit(True),
        "phi_fields_accessed": F.array(*map(F.lit, PATIENT_COLUMNS)), "business_justification": F.col("business_justification"),
        "request_id": F.concat(F.lit("lookup-"), F.col("lookup_id").cast("string")), "created_at": ts_lit(now)}
    return answers.filter(F.col("outcome") == "full").select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in AUDIT_LOGS.fields])


def audited_lookups(claims: DataFrame, lookups: DataFrame, audit_dir: str) -> DataFrame:
    """The answers, after the audit rows that they call for are in ``audit_dir``.

    Rows that are there already, from a run that was repeated, are not added again."""
    answers = answer_lookups(claims, lookups)
    records = read_records(answers, dt.datetime.now())
    if names_in(audit_dir):
        records = insert_missing(claims.sparkSession.read.schema(AUDIT_LOGS).parquet(audit_dir), records, ["id"])
    writers.append(records, audit_dir)
    return answers.select("lookup_id", "outcome", "claim_pk", *CLAIM_COLUMNS, *PATIENT_COLUMNS)
