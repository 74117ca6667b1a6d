"""Realized-gains dating and tax reporting on Spark.

Broker P&L statements list realized gains per symbol without sale dates.
This package dates each statement line by matching its sell amount against
sell totals from the trade ledger, labels it before or after a tax-rate
cut-off, checks that no line was lost or duplicated, and reports profit,
loss and tax per account, period and holding term. Everything is a lazy
DataFrame transformation, so one job handles any number of accounts.
"""

from realgains.config import INCLUSIVE_RULE, STRICT_RULE, PeriodRule, RateSchedule
from realgains.plans.segregate import segregate_gains

__all__ = ["INCLUSIVE_RULE", "STRICT_RULE", "PeriodRule", "RateSchedule", "segregate_gains"]
