"""Small tables built row by row for tests: missing columns get plain defaults."""

import datetime as dt
import decimal

from claimforge.sources.schemas import SCHEMAS

NOON = dt.datetime(2024, 3, 1, 12)

# A made-up claim that passes every rule.
DEFAULTS = {
    "claims": {"id": 1, "claim_id": "C1", "facility_id": "F1", "patient_account_number": "A1", "patient_first_name": "Ann",
               "patient_last_name": "Lee", "patient_date_of_birth": dt.date(1980, 1, 1), "service_from_date": dt.date(2024, 2, 1),
               "service_to_date": dt.date(2024, 2, 2), "admission_date": dt.date(2024, 2, 1), "discharge_date": dt.date(2024, 2, 2),
               "insurance_type": "MEDICARE", "financial_class": "OUTPATIENT", "total_charges": 100, "processing_status": "pending",
               "created_at": NOON, "updated_at": NOON, "billing_provider_npi": "1234567893", "primary_diagnosis_code": "J45.0", "retry_count": 0},
    "claim_lines": {"claim_id": 1, "line_number": 1, "procedure_code": "99213", "units": 1, "charge_amount": 100, "updated_at": NOON,
                    "service_date": dt.date(2024, 2, 1)},
    "failed_claims": {"id": 1, "original_claim_id": 1, "failure_category": "missing_data", "can_reprocess": True, "reprocess_count": 0,
                      "resolution_status": "PENDING", "failed_at": NOON, "charge_amount": 100, "facility_id": "F1"},
    "rvu_data": {"procedure_code": "99213", "work_rvu": 1, "practice_expense_rvu": 1, "malpractice_rvu": 1, "total_rvu": 2,
                 "effective_date": dt.date(2020, 1, 1), "status": "ACTIVE", "category": "E/M"},
}


def table(spark, name, rows):
    """``rows`` (dicts of what differs from the defaults) with the declared schema."""
    schema = SCHEMAS[name]

    def value(row, field):
        v = row.get(field.name, DEFAULTS.get(name, {}).get(field.name))
        return decimal.Decimal(str(v)) if field.dataType.typeName() == "decimal" and v is not None else v

    return spark.createDataFrame([tuple(value(r, f) for f in schema.fields) for r in rows], schema)


def write_tables(spark, base, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return str(base)
