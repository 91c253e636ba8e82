"""Row-level validation rules and the allowed values that they check against."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

# Allowed values for categorical columns.
STORE_TYPES = ("Physical", "Online")
MOVEMENT_TYPES = ("receipt", "sale_out", "transfer_in", "transfer_out", "adjustment")
INBOUND_TYPES = ("receipt", "transfer_in")
OUTBOUND_TYPES = ("sale_out", "transfer_out")
CHANGE_TYPES = ("insert_initial", "type2_change", "type1_update", "discontinued")
SEVERITIES = ("INFO", "WARNING", "ERROR")
RUN_STATUSES = ("SUCCESS", "FAILED", "RUNNING", "SKIPPED")

# Sentinel end date for the current version of an SCD Type 2 record.
OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    Attributes:
        name: The name used to report violations.
        column: The column that the rule validates.
        broken_when: SQL predicate that is true for an invalid row. NULL is not a violation.
    """

    name: str
    column: str
    broken_when: str

    @property
    def label(self) -> str:
        """The rule name and its column, formatted as ``name(column)``."""
        return f"{self.name}({self.column})"


def not_null(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column."""
    return tuple(Rule("not_null", column, f"{column} IS NULL") for column in columns)


def not_zero(column: str) -> Rule:
    """Build a rule that disallows zero."""
    return Rule("not_zero", column, f"{column} = 0")


def positive(column: str) -> Rule:
    """Build a rule that disallows zero and negative values."""
    return Rule("positive", column, f"{column} <= 0")


def in_list(column: str, values: Iterable[str]) -> Rule:
    """Build a rule that allows only the given values (exact, case-sensitive match)."""
    return Rule("in_list", column, f"{column} NOT IN {_to_sql_list(values)}")


def _to_sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(repr(value) for value in values) + ")"


KNOWN_STORE_TYPE = in_list("store_type", STORE_TYPES)
KNOWN_SEVERITY = in_list("alert_severity", SEVERITIES)
KNOWN_RUN_STATUS = in_list("status", RUN_STATUSES)

# Stock balances sum signed quantities, so each quantity's sign must match its movement type.
WRONG_SIGN = Rule(
    "wrong_sign",
    "quantity",
    f"(movement_type IN {_to_sql_list(INBOUND_TYPES)} AND quantity < 0)"
    f" OR (movement_type IN {_to_sql_list(OUTBOUND_TYPES)} AND quantity > 0)",
)
MOVEMENT_RULES = (
    Rule(
        "unknown_type",
        "movement_type",
        f"movement_type NOT IN {_to_sql_list(MOVEMENT_TYPES)}",
    ),
    Rule("zero_quantity", "quantity", "quantity = 0"),
    WRONG_SIGN,
)
SALE_RULES = (*not_null("quantity", "unit_price"), not_zero("quantity"))
SNAPSHOT_RULES = not_null("snapshot_source", "snapshot_taken_at")
STORE_RULES = (*not_null("store_id"), KNOWN_STORE_TYPE)
VERSION_RULES = (
    Rule("bad_range", "effective_from", "effective_from >= effective_to"),
    Rule(
        "current_not_open",
        "effective_to",
        f"is_current AND effective_to <> DATE '{OPEN_END_DATE}'",
    ),
)
