"""NaN-safe expressions for measurements.

Spark orders NaN above every number, so a plain ``value > limit`` is true for NaN. In the feeds NaN
means "not measured", so comparisons and aggregations use these helpers instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column(value), F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not NaN or infinite; null if null. Supports predicate pushdown."""
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether the value is strictly above the threshold; false for NaN."""
    value = column(value)
    return (value > threshold) & ~F.isnan(value)


def is_outside(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Check whether the value is strictly outside the bounds; never true for NaN."""
    return (column(value) < column(low)) | exceeds(value, column(high))
