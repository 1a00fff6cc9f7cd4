"""Claim validation rule sets as column expressions.

A rule set is a list of ``Rule``s; each rule is a boolean Spark expression
over one wide row per claim (the claim's columns plus a few per-claim line
aggregates).  All rules of a set are evaluated in one projection into an
``array<struct>``; ``explode`` gives the long (claim, rule) table and the
per-claim verdict is computed on the same array before exploding, so no
extra shuffle is needed.  No rule is evaluated in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions import (age_calendar, age_days365, blank, cpt_or_hcpcs, icd10_loose,
                                  icd10_strict, npi_ten_digits)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    name: str
    category: str
    severity: str | Column  # info | warning | error | critical (may depend on the row)
    passed: Column         # true when the claim satisfies the rule
    message: Column | str  # text reported when it does not
    field: str | None = None


def register_rule(rules: list[Rule], rule_id: str, category: str, severity: str,
                  condition: Column | str, message: str, field: str | None = None,
                  name: str | None = None) -> list[Rule]:
    """Add a user rule; ``condition`` is a Column or a Spark SQL expression."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return rules + [Rule(rule_id, name or rule_id, category, severity, cond, message, field)]


RESULT = "struct<rule_id:string,rule_name:string,category:string,severity:string,passed:boolean,message:string,field:string>"


def _entry(r: Rule, on_null: str) -> Column:
    # A rule whose expression is null (missing input) passes or fails as
    # the set's on_null policy says.
    ok = F.coalesce(r.passed, F.lit(on_null == "pass"))
    msg = r.message if isinstance(r.message, Column) else F.lit(r.message)
    sev = r.severity if isinstance(r.severity, Column) else F.lit(r.severity)
    if on_null == "critical":
        sev = F.when(r.passed.isNull(), F.lit("critical")).otherwise(sev)
    return F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.name).alias("rule_name"),
                    F.lit(r.category).alias("category"), sev.alias("severity"),
                    ok.alias("passed"), F.when(~ok, msg).alias("message"),
                    F.lit(r.field).cast("string").alias("field"))


def evaluate(wide: DataFrame, rules: list[Rule], keep: list[str], on_null: str = "pass") -> DataFrame:
    """Wide claim rows -> one row per claim with ``results`` (all rule
    outcomes), ``is_valid`` (no failed error/critical rule), error and
    warning counts."""
    arr = F.array(*[_entry(r, on_null) for r in rules])
    out = wide.select(*keep, arr.alias("results"))
    failed = F.filter("results", lambda x: ~x.passed)
    blocking = F.filter(failed, lambda x: x.severity.isin("error", "critical"))
    return out.select(*keep, "results",
                      (F.size(blocking) == 0).alias("is_valid"),
                      F.size(blocking).alias("error_count"),
                      F.size(F.filter(failed, lambda x: x.severity == "warning")).alias("warning_count"))


def long_results(evaluated: DataFrame, keep: list[str]) -> DataFrame:
    return evaluated.select(*keep, "is_valid", F.explode("results").alias("r")).select(
        *keep, "r.rule_id", "r.rule_name", "r.category", "r.severity", "r.passed", "r.message",
        "r.field", "is_valid")


# ---------------------------------------------------------------------------
# per-claim line aggregates the rule sets read
# ---------------------------------------------------------------------------

def line_facts(lines: DataFrame, with_codes: bool = True) -> DataFrame:
    """Per claim: line rows, rows with a blank code, sum of charges, and
    (``with_codes``) the line codes failing the CPT/HCPCS shape, for
    messages."""
    aggs = [F.count(F.lit(1)).alias("line_rows"),
            F.count_if(blank("procedure_code")).alias("blank_code_rows"),
            F.sum(F.coalesce("charge_amount", F.lit(0))).alias("line_charge_sum")]
    if with_codes:
        code_bad = ~cpt_or_hcpcs("procedure_code")
        aggs.append(F.array_sort(F.collect_list(F.when(code_bad, F.struct(
            F.col("line_number"), F.coalesce("procedure_code", F.lit("")).alias("code"))))).alias("bad_codes"))
    return lines.groupBy(F.col("claim_id").alias("_lc_claim")).agg(*aggs)


def claims_with_line_facts(claims: DataFrame, lines: DataFrame, with_codes: bool = True) -> DataFrame:
    lf = line_facts(lines, with_codes)
    j = claims.join(lf, claims.id == lf._lc_claim, "left")
    return j.withColumn("line_rows", F.coalesce("line_rows", F.lit(0))) \
            .withColumn("blank_code_rows", F.coalesce("blank_code_rows", F.lit(0))) \
            .withColumn("line_charge_sum", F.coalesce("line_charge_sum", F.lit(0)))


# ---------------------------------------------------------------------------
# rule sets
# ---------------------------------------------------------------------------

def fast_rules() -> list[Rule]:
    """The seven checks of the claims job's first stage (all errors)."""
    c = F.col
    return [
        Rule("F1", "claim_id", "required", "error", ~blank("claim_id"), "Missing claim ID", "claim_id"),
        Rule("F2", "facility_id", "required", "error", ~blank("facility_id"), "Missing facility ID", "facility_id"),
        Rule("F3", "patient_account_number", "required", "error", ~blank("patient_account_number"),
             "Missing patient account number", "patient_account_number"),
        Rule("F4", "service_dates", "dates", "error",
             ~(c("service_from_date").isNotNull() & c("service_to_date").isNotNull()
               & (c("service_from_date") > c("service_to_date"))),
             "Service from date after service to date", "service_from_date"),
        Rule("F5", "charges", "financial", "error", F.coalesce(c("total_charges") > 0, F.lit(False)),
             "Total charges must be greater than zero", "total_charges"),
        Rule("F6", "lines", "lines", "error", c("line_rows") > 0, "No line items found", None),
        Rule("F7", "line_codes", "lines", "error", c("blank_code_rows") == 0,
             "Missing procedure code in a line", "procedure_code"),
    ]


def standard_rules(as_of) -> list[Rule]:
    """Required fields, dates, financial, provider, demographics, diagnosis,
    insurance and line-count rules with their severities."""
    c = F.col
    d = F.lit(as_of).cast("date")
    age = age_days365("patient_date_of_birth", d)
    ssn_len = F.length(F.regexp_replace(F.coalesce(c("patient_ssn"), F.lit("")), r"\s", ""))
    return [
        Rule("S01", "claim_id_required", "required_fields", "error", ~blank("claim_id"), "Claim ID is required", "claim_id"),
        Rule("S02", "facility_id_length", "required_fields", "error",
             F.coalesce(F.length(F.trim("facility_id")) >= 3, F.lit(False)), "Facility ID must have at least 3 characters", "facility_id"),
        Rule("S03", "patient_name_required", "required_fields", "error",
             ~blank("patient_first_name") & ~blank("patient_last_name"), "Patient first and last name are required", "patient_last_name"),
        Rule("S04", "dob_required", "required_fields", "error", c("patient_date_of_birth").isNotNull(),
             "Patient date of birth is required", "patient_date_of_birth"),
        Rule("S05", "service_not_future", "dates", "error",
             F.coalesce(c("service_from_date") <= d, F.lit(True)) & F.coalesce(c("service_to_date") <= d, F.lit(True)),
             "Service dates cannot be in the future", "service_from_date"),
        Rule("S06", "discharge_after_admission", "dates", "error",
             F.coalesce(c("discharge_date") >= c("admission_date"), F.lit(True)),
             "Discharge date before admission date", "discharge_date"),
        Rule("S07", "service_within_stay", "dates", "warning",
             F.coalesce((c("service_from_date") >= c("admission_date")) & (c("service_to_date") <= c("discharge_date")), F.lit(True)),
             "Service dates outside the admission period", "service_from_date"),
        Rule("S08", "service_span", "dates", "warning",
             F.coalesce(F.datediff("service_to_date", "service_from_date") <= 365, F.lit(True)),
             "Service period longer than 365 days", "service_to_date"),
        Rule("S09", "charges_positive", "financial", "error", F.coalesce(c("total_charges") > 0, F.lit(False)),
             "Total charges must be positive", "total_charges"),
        Rule("S10", "charges_reasonable", "financial", "warning", F.coalesce(c("total_charges") < 1000000, F.lit(True)),
             "Total charges unusually high", "total_charges"),
        Rule("S11", "lines_match_total", "financial", "warning",
             (c("line_rows") == 0) | (F.abs(c("line_charge_sum") - F.coalesce(c("total_charges"), F.lit(0))) < 1),
             "Line charges do not add up to the claim total", "total_charges"),
        Rule("S12", "billing_npi_format", "provider", "error", npi_ten_digits("billing_provider_npi"),
             "Billing provider NPI must be 10 digits", "billing_provider_npi"),
        Rule("S13", "billing_name_required", "provider", "error", ~blank("billing_provider_name"),
             "Billing provider name is required", "billing_provider_name"),
        Rule("S14", "age_range", "demographics", "error", F.coalesce(age.between(0, 150), F.lit(False)),
             "Patient age outside 0-150", "patient_date_of_birth"),
        Rule("S15", "ssn_length", "demographics", "warning",
             c("patient_ssn").isNull() | ssn_len.isin(9, 11), "SSN must have 9 or 11 characters", "patient_ssn"),
        Rule("S16", "diagnosis_required", "diagnosis", "error",
             F.coalesce(F.length(F.trim("primary_diagnosis_code")) >= 3, F.lit(False)), "Primary diagnosis is required", "primary_diagnosis_code"),
        Rule("S17", "diagnosis_format", "diagnosis", "error", icd10_strict(F.upper(F.trim("primary_diagnosis_code"))),
             "Primary diagnosis is not a valid ICD-10 code", "primary_diagnosis_code"),
        Rule("S18", "insurance_required", "insurance", "error", ~blank("insurance_type"),
             "Insurance type is required", "insurance_type"),
        Rule("S19", "financial_class_required", "insurance", "error", ~blank("financial_class"),
             "Financial class is required", "financial_class"),
        Rule("S20", "has_lines", "lines", "error", c("line_rows") >= 1, "Claim has no line items", None),
        Rule("S21", "line_limit", "lines", "warning", c("line_rows") <= 50, "Claim has more than 50 line items", None),
        Rule("S22", "line_codes_present", "lines", "error", c("blank_code_rows") == 0,
             "A line item has no procedure code", "procedure_code"),
    ]


# Financial classes accepted by the comprehensive rule set.
VALID_FINANCIAL_CLASSES = ["INPATIENT", "OUTPATIENT", "EMERGENCY", "OBSERVATION", "CLINIC",
                           "HOME_HEALTH", "HOSPICE", "SNF", "REHAB", "PSYCH", "SUBSTANCE_ABUSE"]


def comprehensive_rules(as_of) -> list[Rule]:
    """Patient data, financial, coding and service-date rules."""
    c = F.col
    d = F.lit(as_of).cast("date")
    age = age_calendar("patient_date_of_birth", d)
    name_ok = (F.coalesce(c("patient_first_name").rlike(r"^[A-Za-z\s\-'\.]{1,100}$"), F.lit(False))
               & F.coalesce(c("patient_last_name").rlike(r"^[A-Za-z\s\-'\.]{1,100}$"), F.lit(False)))
    total = F.coalesce(c("total_charges"), F.lit(0))
    tolerance = F.greatest(F.lit(0.01), F.abs(total.cast("double")) * 0.001)
    bad_list = F.array_join(F.transform("bad_codes", lambda x: F.concat(
        F.lit("Line "), x.line_number.cast("string"), F.lit(": invalid procedure code '"), x.code, F.lit("'"))), "; ")
    sdr_msg = (F.when(c("service_from_date") > c("service_to_date"), F.lit("Service from date after service to date"))
               .when(c("service_to_date") > d, F.lit("Service date in the future"))
               .when(c("service_from_date") < F.date_sub(d, 730), F.lit("Service date older than 730 days")))
    sdr_sev = F.when(c("service_from_date") > c("service_to_date"), F.lit("error")).otherwise(F.lit("warning"))
    fvr1_sev = F.when(total <= 0, F.lit("error")).otherwise(F.lit("warning"))
    return [
        Rule("PDR001", "patient_name", "patient_data", "error", name_ok, "Patient name missing or has invalid characters", "patient_last_name"),
        Rule("PDR002", "patient_age", "patient_data", "error", F.coalesce(age.between(0, 150), F.lit(False)), "Patient age outside 0-150", "patient_date_of_birth"),
        Rule("PDR003", "dob_not_future", "patient_data", "error", F.coalesce(c("patient_date_of_birth") <= d, F.lit(False)), "Date of birth in the future", "patient_date_of_birth"),
        Rule("PDR004", "ssn_format", "patient_data", "warning",
             c("patient_ssn").isNull() | c("patient_ssn").rlike(r"^\d{3}-?\d{2}-?\d{4}$"), "SSN format invalid", "patient_ssn"),
        Rule("PDR005", "account_length", "patient_data", "error",
             F.coalesce(F.length("patient_account_number").between(3, 50), F.lit(False)), "Account number must have 3-50 characters", "patient_account_number"),
        Rule("FVR001", "charge_range", "financial", fvr1_sev, (total > 0) & (total <= 1000000),
             F.when(total <= 0, F.lit("Total charges must be positive")).otherwise(F.lit("Total charges above 1,000,000")), "total_charges"),
        Rule("FVR002", "line_total_match", "financial", "error",
             (c("line_rows") == 0) | (F.abs((total - c("line_charge_sum")).cast("double")) <= tolerance),
             "Claim total does not match the sum of line charges", "total_charges"),
        Rule("FVR003", "financial_class", "financial", "error",
             F.coalesce(F.upper("financial_class").isin(*VALID_FINANCIAL_CLASSES), F.lit(False)),
             "Unknown financial class", "financial_class"),
        Rule("CCR001", "diagnosis_code", "coding", "error", icd10_loose("primary_diagnosis_code"),
             "Primary diagnosis missing or not ICD-10 shaped", "primary_diagnosis_code"),
        Rule("CCR002", "procedure_codes", "coding", "error", F.size(F.coalesce("bad_codes", F.array())) == 0,
             bad_list, "procedure_code"),
        Rule("SDR001", "service_dates", "service_dates", sdr_sev, sdr_msg.isNull() & c("service_from_date").isNotNull(),
             F.coalesce(sdr_msg, F.lit("Service from date missing")), "service_from_date"),
    ]
