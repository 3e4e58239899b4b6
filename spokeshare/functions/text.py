"""Text normalization for the trip feed's categorical columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeshare.functions.rounding import as_col

# The two rider segments of the feed, in their canonical spelling.
USER_TYPES = ("Annual Member", "Casual")


def normalize_bike_type(c="bike_type") -> Column:
    """Lower case without outer blanks."""
    return F.lower(F.trim(as_col(c)))


def normalize_user_type(c="user_type") -> Column:
    """Canonical segment name when the value equals one after trimming and ignoring case.

    Any other value is kept exactly as stored.
    """
    key = F.lower(F.trim(as_col(c)))
    out = as_col(c)
    for name in reversed(USER_TYPES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def label_prefix(c, length: int = 20) -> Column:
    """The first ``length`` characters of a label."""
    return F.substring(as_col(c), 1, length)
