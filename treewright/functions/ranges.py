"""Order-preserving numeric buckets for computing cumulative sums in parallel.

A cumulative sum over a single ordered window processes an entire group in one task. Bucketing the values
splits it into sums within each bucket and a much smaller sum across buckets. Buckets are fixed subdivisions
of each octave (factor of two), so they need no pass over the data, and their sizes are bounded for any
input: a fine bucket holds under 2 million distinct doubles, a coarse bucket about 4 million fine buckets, and
there are about 4 million coarse buckets in total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, ln, signum

FINE_BUCKETS_PER_OCTAVE = 2**32
COARSE_BUCKETS_PER_OCTAVE = 2**10

# Bounds just outside the exponent range of finite doubles.
_LOWEST_EXPONENT = -1076.0
_HIGHEST_EXPONENT = 1025.0


def log_bucket(value: Column, buckets_per_octave: int) -> Column:
    """Return the log-scale bucket index, which is non-decreasing in ``value``. Null input returns null."""
    exponent = least(ln(F.abs(value)) / math.log(2), lit(_HIGHEST_EXPONENT))
    return signum(value).cast("long") * floor(
        (exponent - _LOWEST_EXPONENT) * float(buckets_per_octave)
    )


def exclusive_cumsum(col: Column | str, window: WindowSpec) -> Column:
    """Sum the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
