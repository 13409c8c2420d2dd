"""Column expressions shared by all jobs (JVM-side, inside whole-stage codegen)."""

from balancekeeper.functions.records import (
    is_well_formed,
    is_money,
    is_valid,
    is_counted,
    invalid_reason,
    refused_amount_reason,
    money,
    signed_amount,
    signed_money,
    is_valid_time,
)
from balancekeeper.functions.time import to_millis, from_millis
from balancekeeper.functions.audit import audit_line

__all__ = [
    "is_well_formed", "is_money", "is_valid", "is_counted", "invalid_reason",
    "refused_amount_reason", "money", "signed_amount", "signed_money", "is_valid_time",
    "to_millis", "from_millis", "audit_line",
]
