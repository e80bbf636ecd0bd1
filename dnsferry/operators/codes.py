"""Data dictionaries that show how log codes are decoded and how much traffic each code accounts for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.masks import mask_categories, set_bits
from dnsferry.functions.verdicts import (
    PROXY_BLOCKED_CATEGORY,
    blocked_flag,
    has_blocked_category,
)


def build_verdict_dictionary(lookups: DataFrame) -> DataFrame:
    """Return the blocked flag, lookup count and distinct origin count per handling and category state."""
    counts = lookups.groupBy(
        "handling", has_blocked_category(F.col("categories")).alias("listed")
    ).agg(F.count("*").alias("lookups"), F.count_distinct("origin_id").alias("origins"))
    in_blocked_category = F.col("listed")
    category_state = (
        F.when(in_blocked_category, f"with_{PROXY_BLOCKED_CATEGORY}")
        .when(~in_blocked_category, f"without_{PROXY_BLOCKED_CATEGORY}")
        .otherwise("missing")
    )
    blocked = blocked_flag(F.col("handling"), in_blocked_category)
    return counts.select(
        "handling",
        category_state.alias("category_state"),
        blocked.alias("blocked"),
        "lookups",
        "origins",
    )


def build_mask_dictionary(log_fields: DataFrame) -> DataFrame:
    """Return one row per mask string in split log lines, with all its set bits and the categories used for delivery."""
    mask = F.col("mask")
    mask_counts = (
        log_fields.filter(mask.isNotNull())
        .groupBy("mask")
        .agg(F.count("*").alias("line_count"))
    )
    return mask_counts.select(
        "mask",
        set_bits(mask).alias("set_bits"),
        mask_categories(mask).alias("categories"),
        "line_count",
    )
