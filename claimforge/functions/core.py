"""Time, arithmetic and text helpers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_", "seconds_between", "hours_between", "trunc_ts", "floor_minutes", "pct", "ratio",
    "blank", "not_blank", "age_days365", "age_calendar", "age_band", "priority_rank",
    "clean_name", "gender_code", "class_code", "diagnosis_pointers", "weekday_mon0",
    "as_double", "money",
]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as double (time-zone independent)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(1_000_000.0)


def hours_between(start, end) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def trunc_ts(unit: str, c) -> Column:
    """``date_trunc`` that keeps a zone-less timestamp zone-less."""
    return F.date_trunc(unit, col_(c)).cast("timestamp_ntz")


def floor_minutes(c, minutes: int) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` within its hour."""
    c = col_(c)
    hour = trunc_ts("hour", c)
    m = F.floor(F.minute(c) / F.lit(minutes)) * F.lit(minutes)
    return hour + F.make_dt_interval(F.lit(0), F.lit(0), m.cast("int"))


def ratio(num, den) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    num, den = col_(num), col_(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct(num, den, default=None) -> Column:
    """Percentage ``num / den x 100``; ``default`` when the denominator is 0."""
    num, den = col_(num), col_(den)
    out = F.when(den != 0, num.cast("double") * F.lit(100.0) / den.cast("double"))
    if default is not None:
        out = out.otherwise(F.lit(float(default)))
    return out


def blank(c) -> Column:
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c) -> Column:
    return ~blank(c)


def as_double(c) -> Column:
    return col_(c).cast("double")


def money(c, precision: int = 22) -> Column:
    return col_(c).cast(f"decimal({precision},2)")


def age_days365(dob, as_of) -> Column:
    """Age as floor(days / 365) — the scoring-stage definition."""
    return F.floor(F.datediff(col_(as_of), col_(dob)) / F.lit(365)).cast("int")


def age_calendar(dob, as_of) -> Column:
    """Whole calendar years between ``dob`` and ``as_of``."""
    dob, as_of = col_(dob), col_(as_of)
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age) -> Column:
    """Analytics age bands; negative ages fall in the youngest band."""
    age = col_(age)
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 18, "0-17").when(age < 30, "18-29").when(age < 40, "30-39")
            .when(age < 50, "40-49").when(age < 65, "50-64").otherwise("65+"))


def priority_rank(c) -> Column:
    """Work order of claim priorities: critical 3, high 2, medium 1, low 0, other -1."""
    c = col_(c)
    return (F.when(c == "critical", 3).when(c == "high", 2).when(c == "medium", 1)
            .when(c == "low", 0).otherwise(-1))


def clean_name(*parts) -> Column:
    """Join name parts with single spaces, skipping nulls, collapsing white space."""
    joined = F.concat_ws(" ", *[col_(p) for p in parts])
    return F.trim(F.regexp_replace(joined, r"\s+", " "))


def gender_code(c) -> Column:
    g = F.upper(F.trim(col_(c)))
    return F.when(g.isin("M", "F", "U"), g).otherwise(F.lit("U"))


# Financial class codes of the analytics model; unknown codes pass through.
FINANCIAL_CLASS_CODES = {"A": "A", "B": "B", "MA": "MA", "BC": "BC", "HM": "HM",
                         "SP": "SP", "WC": "WC", "CO": "CO"}


def class_code(c) -> Column:
    c = col_(c)
    m = F.create_map(*[F.lit(x) for kv in FINANCIAL_CLASS_CODES.items() for x in kv])
    return F.coalesce(F.element_at(m, c), c)


def diagnosis_pointers(c) -> Column:
    """Normalise raw pointer text (JSON array or comma list) to ``array<int>``.

    Digit-only items are kept in order; anything without one gives ``[1]``.
    """
    c = col_(c)
    body = F.regexp_replace(F.coalesce(c, F.lit("")), r"[\[\]]", "")
    items = F.transform(F.split(body, ","), lambda x: F.trim(x))
    digits = F.filter(items, lambda x: x.rlike(r"^[0-9]+$"))
    as_int = F.transform(digits, lambda x: x.cast("int"))
    return F.when(F.size(as_int) > 0, as_int).otherwise(F.array(F.lit(1)))


def weekday_mon0(c) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(col_(c))
