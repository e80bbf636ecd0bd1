"""Versioned tables that merge each new delivery or export incrementally, avoiding a full rebuild."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.operators.feeds import TYPED_FEED
from dnsferry.storage.files import DiscardCallback
from dnsferry.storage.standing import VersionedTable

_IDENTITY_KEY = ["org_id", "origin_id"]
_IDENTITY_VALUES = ["label", "origin_type_id"]


class LookupTotals(VersionedTable):
    """Running totals per distinct lookup: latest timestamp, count, and first and last delivery day.

    Each day is stored as a separate part, and parts are merged on read. Whenever `PARTS_PER_FOLD` parts cover
    the same number of days, they are compacted into one. Most merges therefore rewrite no history, and both the
    part count and the rewrites per row grow logarithmically with the number of days.
    """

    PARTS_PER_FOLD = 6
    SCHEMA = (
        "handling string, categories array<int>, qname string, origin_id bigint, "
        "ts timestamp, qname_count bigint, first_day date, last_day date"
    )

    def __init__(
        self, spark: SparkSession, location: str, discard: DiscardCallback | None = None
    ):
        super().__init__(spark, location, self.SCHEMA, discard)

    def read(self) -> DataFrame:
        return _merge_totals(super().read())

    def merged_days(self) -> list[date]:
        return [date.fromisoformat(day) for day in self.notes().get("days", [])]

    def merge(self, day: date, lookups: DataFrame) -> bool:
        """Merge one delivery day's lookups. Days may arrive out of order; already merged days are skipped."""
        merged_days = self.merged_days()
        if day in merged_days:
            return False
        incoming_df = lookups.select(
            *TYPED_FEED.group_columns,
            "ts",
            F.col("qname").isNotNull().cast("bigint").alias("qname_count"),
            F.lit(day).alias("first_day"),
            F.lit(day).alias("last_day"),
        )
        days_per_part = [*self.notes().get("days_per_part", []), 1]
        while (
            days_per_part[-self.PARTS_PER_FOLD :]
            == days_per_part[-1:] * self.PARTS_PER_FOLD
        ):
            days_per_part[-self.PARTS_PER_FOLD :] = [
                days_per_part[-1] * self.PARTS_PER_FOLD
            ]
        parts_to_keep = len(days_per_part) - 1
        days = [merged_day.isoformat() for merged_day in sorted([*merged_days, day])]
        self.update(
            _merge_totals(self.rows_after(parts_to_keep).unionByName(incoming_df)),
            parts_to_keep,
            days=days,
            days_per_part=days_per_part,
        )
        return True


class IdentityTable(VersionedTable):
    """One row per organisation and origin ever exported, with its change type from the latest export.

    `keyless` holds the rows from the latest export with a null org id or origin id.
    """

    SCHEMA = (
        "org_id string, origin_id string, change_kind string, label string, origin_type_id string, "
        "old_label string, old_origin_type_id string"
    )

    def __init__(
        self, spark: SparkSession, location: str, discard: DiscardCallback | None = None
    ):
        super().__init__(spark, location, self.SCHEMA, discard)
        export_schema = ", ".join(
            f"{name} string" for name in (*_IDENTITY_KEY, *_IDENTITY_VALUES)
        )
        self.keyless = VersionedTable(
            spark, f"{location}/keyless", export_schema, discard
        )

    def merge(self, export_df: DataFrame) -> bool:
        """Merge a full export, marking each key as 'added', 'changed', 'removed' or 'same'.

        An export with the same content as the previous one is skipped, so a retry doesn't reset the change types.
        """
        fingerprint = _fingerprint(export_df)
        if fingerprint == self.notes().get("fingerprint"):
            return False
        has_key = F.col("org_id").isNotNull() & F.col("origin_id").isNotNull()
        self.keyless.update(export_df.filter(~has_key))
        self.update(
            _merge_identity_changes(
                self.read(), _deduplicate_by_key(export_df.filter(has_key))
            ),
            fingerprint=fingerprint,
        )
        return True


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*TYPED_FEED.group_columns).agg(
        F.max("ts").alias("ts"),
        F.sum("qname_count").alias("qname_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _fingerprint(export_df: DataFrame) -> str:
    """Compute an order-independent digest of the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct(*_IDENTITY_KEY, *_IDENTITY_VALUES)))
    row_count, hash_sum = export_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def _deduplicate_by_key(export_df: DataFrame) -> DataFrame:
    """Keep the first row per key as the struct `new`, ordered by label then origin type, ascending with nulls last."""
    sort_keys = [
        expr
        for name in _IDENTITY_VALUES
        for expr in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    deduped_df = export_df.groupBy(*_IDENTITY_KEY).agg(
        F.min(F.struct(*sort_keys)).alias("winner")
    )
    return deduped_df.select(
        *_IDENTITY_KEY,
        F.struct(*(f"winner.{name}" for name in _IDENTITY_VALUES)).alias("new"),
    )


def _merge_identity_changes(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    previous_df = existing_df.select(
        *_IDENTITY_KEY,
        F.struct(*_IDENTITY_VALUES).alias("old"),
        (F.col("change_kind") == "removed").alias("was_gone"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(new.isNull(), "removed")
        .when(old.isNull() | F.col("was_gone"), "added")
        .when(new == old, "same")
        .otherwise("changed")
    )
    return previous_df.join(incoming_df, _IDENTITY_KEY, "full").select(
        *_IDENTITY_KEY,
        change_kind.alias("change_kind"),
        *(F.coalesce(new, old)[name].alias(name) for name in _IDENTITY_VALUES),
        *(
            F.when(change_kind == "changed", old[name]).alias(f"old_{name}")
            for name in _IDENTITY_VALUES
        ),
    )
