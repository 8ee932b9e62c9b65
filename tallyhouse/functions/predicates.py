"""Shared filter predicates. Each returns null for null input, which filters treat as false."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.events import SUCCEEDED


def has_text(col_name: str) -> Column:
    """Check that the column is neither null nor empty. Whitespace counts as text."""
    return F.col(col_name) != ""


def is_finite(col_name: str) -> Column:
    """Check that the column is not null, NaN or infinite."""
    return F.abs(col_name) < math.inf


def is_payment_successful() -> Column:
    """Check that the payment's ``status`` is ``SUCCEEDED``."""
    return F.col("status") == SUCCEEDED
