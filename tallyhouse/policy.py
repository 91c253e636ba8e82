"""Business settings: the calendar, the stock alert thresholds and the reconciliation window."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.end}"
            )

    def spanning(self, other: "Period") -> "Period":
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))


@dataclass(frozen=True)
class Thresholds:
    """Absolute and relative thresholds. A stock variance must exceed both to raise an alert.

    ``units`` suppresses noise from slow-moving products, and ``share`` (a fraction of the reported
    quantity) suppresses noise from fast-moving ones.
    """

    units: int = 5
    share: Decimal = Decimal("0.03")

    def but(self, units: int | None, share: Decimal | None) -> "Thresholds":
        """Return a copy with the given thresholds overridden. None keeps the current value."""
        return Thresholds(
            self.units if units is None else units,
            self.share if share is None else share,
        )


# Range of the date dimension when none is configured.
DEFAULT_CALENDAR = Period(date(2026, 1, 1), date(2026, 12, 31))


@dataclass(frozen=True)
class Policy:
    """Validation and alerting settings, persisted with the warehouse.

    Attributes:
        calendar: Dates to add to the date dimension. Loads validate against the stored dimension.
        thresholds: The stock variance alert thresholds.
        scope_days: Days a product stays in the reconciliation scope after its last movement.
    """

    calendar: Period | None = None
    thresholds: Thresholds = Thresholds()
    scope_days: int = 90

    def saved(self) -> list:
        """Serialise the settings that are not stored in a table to a list of primitives."""
        return [self.thresholds.units, str(self.thresholds.share), self.scope_days]

    @classmethod
    def restored(cls, values: list) -> "Policy":
        """Deserialise a policy from the output of :meth:`saved`."""
        units, share, scope_days = values
        return cls(None, Thresholds(units, Decimal(share)), scope_days)


DEFAULT_POLICY = Policy()
