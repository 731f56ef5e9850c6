"""Hash-based random values that are deterministic across retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log, shiftrightunsigned, xxhash64

FRACTION_BITS = 52


def uniform(*seed_cols: Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(*seed_cols), 64 - FRACTION_BITS)
    return (bits + 0.5) / float(2**FRACTION_BITS)


def logistic_noise(*seed_cols: Column) -> Column:
    """Return a sample from a logistic distribution with mean 0 and standard deviation 1."""
    return log(1 / uniform(*seed_cols) - 1) * (math.sqrt(3) / math.pi)
