"""Hash digests for comparing large sets without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(column: str) -> Column:
    """Aggregate a group's values into an order-independent 128-bit hash. Values must be unique within the group."""
    return F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(2)))
