"""Column expressions for bucketing and validating a person's ``age``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YOUNGEST, OLDEST = 1, 120
BAND_YEARS = 10
UNKNOWN_BAND = -1


def age_band(age: Column) -> Column:
    """Return the lower bound of the age's ten-year band, or -1 for a null or negative age."""
    return F.when(age >= 0, F.floor(age / BAND_YEARS) * BAND_YEARS).otherwise(
        UNKNOWN_BAND
    )


def plausible_age(age: Column) -> Column:
    """Return the age if it is within the valid range, otherwise null."""
    return F.when(age.between(YOUNGEST, OLDEST), age)
