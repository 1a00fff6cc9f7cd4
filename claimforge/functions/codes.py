"""Format and check-digit rules for diagnosis, procedure and provider codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimforge.functions.core import col_

__all__ = [
    "ICD10_STRICT", "ICD10_LOOSE", "icd10_strict", "icd10_loose", "cpt5", "cpt_or_hcpcs",
    "npi_ten_digits", "npi_coded_ok", "npi_standard_ok", "surgery_code",
]

# ICD-10 shape used by the lookup rules: letter (no U), two characters, optional dot, up to four more.
ICD10_STRICT = r"^[A-TV-Z][0-9][0-9AB]\.?[0-9A-TV-Z]{0,4}$"
# ICD-10 shape used by the coding audit, applied to the upper-cased value without dots.
ICD10_LOOSE = r"^[A-Z][0-9]{2}[A-Z0-9]{0,4}$"


def icd10_strict(c) -> Column:
    return F.coalesce(col_(c).rlike(ICD10_STRICT), F.lit(False))


def icd10_loose(c) -> Column:
    v = F.regexp_replace(F.upper(col_(c)), r"\.", "")
    return F.coalesce(v.rlike(ICD10_LOOSE), F.lit(False))


def cpt5(c) -> Column:
    return F.coalesce(col_(c).rlike(r"^[0-9]{5}$"), F.lit(False))


def cpt_or_hcpcs(c) -> Column:
    c = col_(c)
    return F.coalesce(c.rlike(r"^[0-9]{5}$") | c.rlike(r"^[A-Z][0-9]{4}$"), F.lit(False))


def npi_ten_digits(c) -> Column:
    return F.coalesce(col_(c).rlike(r"^[0-9]{10}$"), F.lit(False))


def _doubled(d: Column) -> Column:
    dd = d * 2
    return F.when(dd > 9, dd - 9).otherwise(dd)


def npi_coded_ok(c) -> Column:
    """Check digit as the claims engine codes it: digits at odd positions
    (0-based) are doubled and digit-summed, the rest added as they are."""
    s = col_(c)
    total = None
    for i in range(10):
        d = F.substring(s, i + 1, 1).cast("int")
        term = _doubled(d) if i % 2 == 1 else d
        total = term if total is None else total + term
    return F.when(npi_ten_digits(s), (total % 10) == 0).otherwise(F.lit(False))


def npi_standard_ok(c) -> Column:
    """The public NPI rule: Luhn over the prefix 80840 and the ten digits."""
    s = F.concat(F.lit("80840"), col_(c))
    total = None
    for j in range(15):
        d = F.substring(s, j + 1, 1).cast("int")
        term = _doubled(d) if (14 - j) % 2 == 1 else d
        total = term if total is None else total + term
    return F.when(npi_ten_digits(col_(c)), (total % 10) == 0).otherwise(F.lit(False))


def surgery_code(c) -> Column:
    """All-digit procedure code in the surgical range 10000..69999."""
    c = col_(c)
    return F.coalesce(c.rlike(r"^[0-9]+$") & c.try_cast("bigint").between(10000, 69999),
                      F.lit(False))
