"""Deterministic means of positive doubles, independent of summation order.

Floating-point rounding makes a sum depend on partitioning, which can change the ranking of donors.
Here each value is assigned to an exponent *band*, within which it is a fixed-point integer of at
most 63 bits. Its three 21-bit *digits* are summed exactly as integers. Only a group's few band
totals are then added as doubles, in a fixed order.

Group by the key and :func:`exponent_band`, and aggregate with :func:`digit_sums`. These partial
sums can be stored and re-aggregated. They support any finite value and up to four trillion rows
per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = ("low_digit", "middle_digit", "high_digit")

_DIGIT_BITS = 21
_BAND_BITS = 9
# Band 0 covers 1/8 to 64. Its unit is 2^-56, which leaves a spare bit for rounding error in log2.
_BAND_0_START, _BAND_0_UNIT = -3, -56
# The unit of lower bands would underflow a double. Values below 1e-290 lose precision.
_LOWEST_BAND = -107


def exponent_band(value_col: str) -> Column:
    band = F.floor((F.log2(value_col) - _BAND_0_START) / _BAND_BITS)
    return F.greatest(band, F.lit(_LOWEST_BAND)).cast("int")


def digit_sums(value_col: str) -> list[Column]:
    """Return the ``DIGITS`` sum aggregates of ``value_col``. Rows must be grouped by ``band``."""
    units = (F.col(value_col) / _band_unit()).cast("long")
    return [
        F.sum(F.shiftright(units, i * _DIGIT_BITS) % 2**_DIGIT_BITS).alias(name)
        for i, name in enumerate(DIGITS)
    ]


def mean_from_bands(count_col: str) -> Column:
    """Aggregate the mean from one row per ``band`` holding its ``DIGITS`` and ``count_col``."""
    units = sum(F.col(name) * 2.0 ** (i * _DIGIT_BITS) for i, name in enumerate(DIGITS))
    bands = F.sort_array(
        F.collect_list(F.struct(_band_unit().alias("unit"), units.alias("units")))
    )
    # Scaling by a power of two is exact and prevents overflow when summing very large values.
    scale = F.greatest(F.max(_band_unit()), F.lit(1.0))
    total = F.aggregate(
        bands, F.lit(0.0), lambda acc, band: acc + band.unit / scale * band.units
    )
    return total / F.sum(count_col) * scale


def _band_unit() -> Column:
    return F.pow(2.0, F.col("band") * _BAND_BITS + _BAND_0_UNIT)
