"""Field checks for request values that arrive as text.

Every check is a JVM expression that is NULL-safe: it returns a boolean that
is true when the value is acceptable, so a bad value rejects one request and
never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.schemas import DOMAINS

_INT = r"\A-?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_PHONE = r"\A[0-9]{10}\z"
_POSITIVE_WHOLE = r"\A0*[1-9][0-9]*(\.0+)?\z"


def present(value: Column) -> Column:
    """Given, not JSON null and not the empty string."""
    return F.coalesce(value.isNotNull() & (value != ""), F.lit(False))


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def is_integer(value: Column, lo: int | None = None, hi: int | None = None) -> Column:
    """An integer in decimal digits that fits a 64-bit id (and the optional range)."""
    n = value.try_cast("bigint")
    cond = value.rlike(_INT) & n.isNotNull()
    if lo is not None:
        cond = cond & (n >= lo)
    if hi is not None:
        cond = cond & (n <= hi)
    return _ok(cond)


def as_long(value: Column) -> Column:
    return F.when(value.rlike(_INT), value.try_cast("bigint"))


def is_date(value: Column) -> Column:
    """A real calendar date written YYYY-MM-DD."""
    return _ok(value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull())


def as_date(value: Column) -> Column:
    return F.when(value.rlike(_DATE), F.try_to_date(value, "yyyy-MM-dd"))


def is_datetime(value: Column) -> Column:
    """A real wall-clock time written YYYY-MM-DD HH:MM:SS."""
    return _ok(value.rlike(_DATETIME) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def as_datetime(value: Column) -> Column:
    return F.when(value.rlike(_DATETIME),
                  F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))


def is_number(value: Column) -> Column:
    return _ok(value.rlike(_NUMBER))


def is_money(value: Column) -> Column:
    """A number with at most two decimals that fits decimal(10,2)."""
    return _ok(value.rlike(_MONEY) & value.try_cast("decimal(10,2)").isNotNull())


def is_phone(value: Column) -> Column:
    """Exactly ten ASCII digits and nothing else, not even a trailing newline."""
    return _ok(value.rlike(_PHONE))


def is_positive_whole(value: Column) -> Column:
    """A positive whole number, given as a JSON number or a numeric string."""
    return _ok(value.rlike(_POSITIVE_WHOLE) & value.try_cast("decimal(38,0)").isNotNull())


def in_domain(value: Column, domain: str) -> Column:
    """The value names a member of the domain, ignoring case."""
    return _ok(F.lower(value).isin(*[v.lower() for v in DOMAINS[domain]]))


def canonical(value: Column, domain: str) -> Column:
    """The domain member's declared spelling for a value given in any case."""
    out = None
    for member in DOMAINS[domain]:
        cond = F.lower(value) == member.lower()
        out = F.when(cond, F.lit(member)) if out is None else out.when(cond, F.lit(member))
    return out


def too_long(value: Column, limit: int) -> Column:
    return _ok(F.length(value) > limit)


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The label of the first check (in order) whose condition holds, else NULL."""
    out = None
    for label, failed in reversed(checks):
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else F.when(cond, F.lit(label)).otherwise(out)
    return out if out is not None else F.lit(None).cast("string")
