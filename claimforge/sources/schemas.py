"""Declared schemas of the input tables.

Reading with a declared schema skips inference, pins decimal precision for
money and RVU values, and fails fast when a file drifts from the model.
Timestamps are zone-less wall-clock values (UTC meant) and stay
``timestamp_ntz`` end to end.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIMS = _struct(
    ("id", L), ("claim_id", S), ("facility_id", S), ("patient_account_number", S),
    ("medical_record_number", S), ("patient_first_name", S), ("patient_middle_name", S),
    ("patient_last_name", S), ("patient_date_of_birth", D), ("patient_ssn", S), ("gender", S),
    ("admission_date", D), ("discharge_date", D), ("service_from_date", D), ("service_to_date", D),
    ("financial_class", S), ("financial_class_id", S), ("insurance_type", S),
    ("total_charges", dec(12, 2)), ("billing_provider_npi", S), ("billing_provider_name", S),
    ("attending_provider_npi", S), ("primary_diagnosis_code", S),
    ("diagnosis_codes", T.ArrayType(S)), ("processing_status", S), ("priority", S),
    ("correlation_id", S), ("batch_id", L), ("created_at", TS), ("updated_at", TS),
    ("processed_at", TS), ("retry_count", I),
)

CLAIM_LINES = _struct(
    ("claim_id", L), ("line_number", I), ("service_date", D), ("procedure_code", S),
    ("procedure_description", S), ("modifier_codes", T.ArrayType(S)), ("units", I),
    ("charge_amount", dec(10, 2)), ("rendering_provider_npi", S), ("diagnosis_pointers", S),
    ("updated_at", TS),
)

CLAIM_EVENTS = _struct(
    ("event_id", L), ("claim_id", L), ("batch_id", L), ("facility_id", S), ("event_type", S),
    ("stage", S), ("event_ts", TS), ("ingested_at", TS), ("rules_passed", I),
    ("rules_failed", I), ("payload", S),
)

FAILED_CLAIMS = _struct(
    ("id", L), ("original_claim_id", L), ("claim_reference", S), ("facility_id", S),
    ("failure_category", S), ("failure_reason", S), ("failure_details", S), ("claim_data", S),
    ("processing_stage", S), ("error_pattern_id", I), ("priority_level", S),
    ("resolution_status", S), ("assigned_to", S), ("resolved_by", S), ("resolved_at", TS),
    ("can_reprocess", B), ("reprocess_count", I), ("charge_amount", dec(12, 2)), ("failed_at", TS),
)

BATCHES = _struct(
    ("id", L), ("batch_id", S), ("facility_id", S), ("source_system", S), ("file_name", S),
    ("status", S), ("priority", S), ("total_claims", I), ("submitted_by", S),
    ("submitted_at", TS), ("started_at", TS), ("completed_at", TS),
)

PERFORMANCE_METRICS = _struct(
    ("id", L), ("metric_type", S), ("metric_name", S), ("metric_value", dec(20, 6)), ("unit", S),
    ("facility_id", S), ("service_name", S), ("tags", S), ("recorded_at", TS), ("received_at", TS),
)

AUDIT_LOGS = _struct(
    ("id", L), ("action_type", S), ("action_description", S), ("user_id", S), ("user_name", S),
    ("user_role", S), ("ip_address", S), ("user_agent", S), ("resource_type", S),
    ("resource_id", S), ("accessed_phi", B), ("phi_fields_accessed", T.ArrayType(S)),
    ("business_justification", S), ("request_id", S), ("session_id", S),
    ("additional_context", S), ("created_at", TS),
)

FACILITIES = _struct(
    ("facility_id", S), ("facility_name", S), ("organization_id", I), ("organization_name", S),
    ("region_id", I), ("region_name", S), ("city", S), ("state", S), ("beds", I),
    ("fiscal_month", I), ("active", B), ("work_gpci", dec(5, 3)), ("pe_gpci", dec(5, 3)),
    ("mp_gpci", dec(5, 3)),
)

PAYER_CLASSES = _struct(
    ("facility_id", S), ("financial_class_id", S), ("financial_class_name", S), ("payer_id", I),
    ("payer_name", S), ("payer_type", S), ("reimbursement_rate", dec(5, 4)),
    ("effective_date", D), ("end_date", D), ("active", B),
)

PHYSICIANS = _struct(
    ("npi", S), ("provider_name", S), ("specialty", S), ("taxonomy_code", S),
    ("facility_id", S), ("active", B),
)

RVU_DATA = _struct(
    ("procedure_code", S), ("description", S), ("category", S), ("subcategory", S),
    ("work_rvu", dec(8, 4)), ("practice_expense_rvu", dec(8, 4)), ("malpractice_rvu", dec(8, 4)),
    ("total_rvu", dec(8, 4)), ("conversion_factor", dec(8, 2)), ("effective_date", D),
    ("end_date", D), ("status", S),
)

VALIDATION_RULES = _struct(
    ("rule_id", I), ("rule_name", S), ("rule_type", S), ("rule_condition", S),
    ("error_message", S), ("severity", S), ("is_active", B),
)

SCHEMAS = {
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
    "claim_events": CLAIM_EVENTS,
    "failed_claims": FAILED_CLAIMS,
    "batches": BATCHES,
    "performance_metrics": PERFORMANCE_METRICS,
    "audit_logs": AUDIT_LOGS,
    "facilities": FACILITIES,
    "payer_classes": PAYER_CLASSES,
    "physicians": PHYSICIANS,
    "rvu_data": RVU_DATA,
    "validation_rules": VALIDATION_RULES,
}

# Reference tables have a fixed size that does not grow with claim volume;
# only these may be broadcast, and even then behind a row-count check.
REFERENCE_TABLES = ("facilities", "payer_classes", "physicians", "rvu_data", "validation_rules")
