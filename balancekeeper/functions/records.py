"""Validity of transaction records and exact money arithmetic.

A record is *well formed* when its five payload fields are present and its type
is one of the three enum symbols, compared exactly (case and blanks matter).
An amount is *money* when it is finite, below 1e16 in absolute value and has at
most two decimals in its shortest round-trip form. Money is summed exactly as
``DECIMAL(18,2)`` and only turned back into the nearest double at the end.

Predicates are plain conjunctions (``IN``, ``IS NOT NULL``, ``= false``) so that
Catalyst pushes them into the Parquet scan; a null field makes them null, which
a filter drops like false. Wrap them in ``F.coalesce(p, F.lit(False))`` before
negating or using them as values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancekeeper.schema import CREDIT_TYPES, MONEY, PAYLOAD, TRANSACTION_TYPES


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_well_formed(prefix: str = "") -> Column:
    """All five payload fields non-null and the type exactly one of the enum symbols."""
    cond = F.col(prefix + "transaction_type").isin(*TRANSACTION_TYPES)
    for name in PAYLOAD[1:]:
        cond = cond & F.col(prefix + name).isNotNull()
    return cond


def is_money(amount="amount") -> Column:
    """Finite, |x| < 1e16, and at most two decimals in shortest round-trip form.

    Spark casts a double to decimal through its shortest decimal string, so a
    value with at most two decimals survives the trip to ``DECIMAL(18,2)`` and
    back unchanged, while sub-cent values come back different.
    """
    a = _c(amount)
    back = a.try_cast(MONEY).cast("double")
    ok = (~F.isnan(a)) & (F.abs(a) < F.lit(1e16)) & (back == a)
    return F.coalesce(ok, F.lit(False))


def is_valid(prefix: str = "") -> Column:
    """Well formed and the amount is money: the record may enter a balance."""
    return is_well_formed(prefix) & is_money(F.col(prefix + "amount"))


def is_counted(prefix: str = "") -> Column:
    """Valid and not flagged as fraud: the record counts towards a balance."""
    return is_valid(prefix) & (F.col(prefix + "is_fraud") == F.lit(False))


def invalid_reason() -> Column:
    """``null_field``, ``bad_type`` or null for a well-formed record."""
    any_null = F.lit(False)
    for name in PAYLOAD:
        any_null = any_null | F.col(name).isNull()
    return (F.when(any_null, F.lit("null_field"))
            .when(~F.col("transaction_type").isin(*TRANSACTION_TYPES), F.lit("bad_type")))


def refused_amount_reason(amount="amount") -> Column:
    """Why the money type refuses an amount: ``not_finite``, ``too_large``, ``sub_cent``; else null."""
    a = _c(amount)
    finite = ~(F.isnan(a) | (F.abs(a) == F.lit(float("inf"))))
    return (F.when(~finite, F.lit("not_finite"))
            .when(F.abs(a) >= F.lit(1e16), F.lit("too_large"))
            .when(~is_money(a), F.lit("sub_cent")))


def money(amount="amount") -> Column:
    """The amount as exact ``DECIMAL(18,2)``; apply only to amounts that pass ``is_money``."""
    return _c(amount).cast(MONEY)


def signed_amount(transaction_type="transaction_type", amount="amount") -> Column:
    """+amount for OPENING and DEPOSIT, -amount for WITHDRAW, as a double."""
    t, a = _c(transaction_type), _c(amount)
    return F.when(t.isin(*CREDIT_TYPES), a).when(t == F.lit("WITHDRAW"), -a)


def signed_money(transaction_type="transaction_type", amount="amount") -> Column:
    """The signed amount as exact decimal money."""
    return signed_amount(transaction_type, money(amount))


def is_valid_time(ts="transaction_time") -> Column:
    """A transaction time is valid when present and not before the Unix epoch."""
    t = _c(ts)
    return F.coalesce(t >= F.lit("1970-01-01 00:00:00+00:00").cast("timestamp"), F.lit(False))
