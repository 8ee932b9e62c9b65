"""Helpers for comparing monetary amounts.

Amounts are doubles, so the last digits of a sum depend on the order in which tasks aggregate it.
Rankings and equality checks round to six decimal places to stay deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005


def round_amount(amount: Column | str) -> Column:
    """Round an amount to six decimal places to remove floating-point noise."""
    return F.round(amount, 6)


def amounts_match(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by at most half a cent."""
    return round_amount(F.abs(left - right)) <= HALF_CENT
