"""Lending policy and reporting period settings, both validated on construction."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta


def require_count(name: str, value: int, minimum: int = 1) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


@dataclass(frozen=True)
class Policy:
    """Per-user limits on concurrent loans and holds, and the loan term.

    Open holds also count towards ``loan_cap``, so a user who reaches the front of a queue
    can always take the loan without exceeding the limit.
    """

    loan_cap: int = 2
    hold_cap: int = 2
    term_days: int = 14

    def __post_init__(self) -> None:
        require_count("loan_cap", self.loan_cap)
        require_count("hold_cap", self.hold_cap)
        require_count("term_days", self.term_days)

    @property
    def term_hours(self) -> int:
        return self.term_days * 24


@dataclass(frozen=True)
class Period:
    """A reporting period covering the first ``kept_ratio`` of ``horizon_days``, starting at ``origin``."""

    origin: datetime = datetime(2015, 1, 1)
    horizon_days: int = 365
    kept_ratio: float = 0.9

    def __post_init__(self) -> None:
        if not isinstance(self.origin, datetime) or self.origin.tzinfo is not None:
            raise ValueError(
                f"origin must be a datetime without a time zone, not {self.origin!r}"
            )
        require_count("horizon_days", self.horizon_days)
        if not 0 < self.kept_ratio <= 1:
            raise ValueError(
                f"kept_ratio must be above 0 and at most 1, not {self.kept_ratio!r}"
            )

    @property
    def days(self) -> int:
        """The length of the period in days, rounded down."""
        return int(self.horizon_days * self.kept_ratio)

    @property
    def cutoff(self) -> datetime:
        """The end of the period (inclusive)."""
        return self.origin + timedelta(days=self.days)


DEFAULT_POLICY = Policy()
DEFAULT_PERIOD = Period()

# Default export timestamp, up to which the stored tables are complete. Jobs can override it.
EXPORTED_AT = DEFAULT_PERIOD.cutoff
