"""Rules that decide how a realized gain is dated, labelled and taxed.

Everything that a tax year or a broker could change is a parameter here: the
rate cut-off day, whether that day belongs to the earlier period, the period
labels, the series marker stripped from ledger symbols and the rate table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Holding terms, as the statement files name them.
SHORT_TERM = "short_term"
LONG_TERM = "long_term"

# Suffix the ledger appends to symbols traded in the BE series.
BE_MARKER = "-BE"

# Financial year 2024-25 rates: short-term 15% before the cut-off and 20% from
# it on; long-term 10% before and 12.5% from it on.
SHORT_TERM_RATE_BEFORE = Decimal("0.15")
SHORT_TERM_RATE_AFTER = Decimal("0.20")
LONG_TERM_RATE_BEFORE = Decimal("0.10")
LONG_TERM_RATE_AFTER = Decimal("0.125")

CUTOFF_DAY = dt.date(2024, 7, 23)

# Grouping key that keeps every rule inside one client account.
ACCOUNT_KEYS: tuple[str, ...] = ("account_id",)


@dataclass(frozen=True)
class PeriodRule:
    """Splits trade dates into the period before and the period after a cut-off.

    With ``inclusive=False`` the cut-off day itself is After; with
    ``inclusive=True`` it is Before. A missing date is always After.
    """

    cutoff: dt.date = CUTOFF_DAY
    inclusive: bool = False
    before_label: str = "Before 2024-07-23"
    after_label: str = "After 2024-07-23"


# Default rule: strictly earlier days are Before.
STRICT_RULE = PeriodRule()

# Notebook variant: the cut-off day is Before, with day-month-year labels.
INCLUSIVE_RULE = PeriodRule(
    inclusive=True,
    before_label="Before 23-July-2024",
    after_label="After 23-July-2024",
)


@dataclass(frozen=True)
class RateSchedule:
    """Tax rate per holding term on each side of the cut-off."""

    short_term_before: Decimal = SHORT_TERM_RATE_BEFORE
    short_term_after: Decimal = SHORT_TERM_RATE_AFTER
    long_term_before: Decimal = LONG_TERM_RATE_BEFORE
    long_term_after: Decimal = LONG_TERM_RATE_AFTER

    def rows(self, rule: PeriodRule) -> list[tuple[str, str, Decimal]]:
        """(date_group, type, rate) rows for the labels of ``rule``."""
        return [
            (rule.before_label, SHORT_TERM, self.short_term_before),
            (rule.after_label, SHORT_TERM, self.short_term_after),
            (rule.before_label, LONG_TERM, self.long_term_before),
            (rule.after_label, LONG_TERM, self.long_term_after),
        ]


DEFAULT_RATES = RateSchedule()

# Long-term gains that stay free of tax in a year, by the period of the sale.
LONG_TERM_ALLOWANCE_BEFORE = 100_000
LONG_TERM_ALLOWANCE_AFTER = 125_000
