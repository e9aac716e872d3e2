"""Arithmetic helpers and row generators with no direct Spark built-in equivalent."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative values and nulls with zero."""
    return F.greatest(as_column(value), F.lit(0))


def all_not_null(*col_names: str) -> Column:
    """Check whether all given columns are non-null. Unlike ``dropna``, allows filter pushdown."""
    return reduce(and_, map(F.isnotnull, col_names))


def explode_variants(*variants: Mapping[str, ColumnOrName]) -> Column:
    """Emit one row per variant. Each variant maps the same column names to values.

    This scans the input once, whereas a union of projections would scan it once per variant.
    """
    structs = [
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def replicate_rows(count: Column | int) -> Column:
    """Replicate each row ``count`` times with a zero-based index. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1, F.lit(1)))
