"""Helpers for reading a corpus, filtering its documents, and materialising intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.batches import BATCH_BYTES
from dnsferry.session import borrowed, apply_default_settings, tune_session
from dnsferry.storage.workspace import Workspace

# Broadcast threshold for an id bitmap, in 64-bit words: 64 MB, or 268 million consecutive ids.
BROADCAST_WORDS = 1 << 22

# Rows hold whole texts or packets, so batches and row groups are limited by size rather than by row count.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
_TABLE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Vectored reads use a thread pool in which each thread retains an off-heap buffer for a whole column chunk.
_READ_SETTINGS = {"parquet.hadoop.vectored.io.enabled": "false"}


class ScratchWorkspace(Workspace):
    """A workspace for large steps that cleans up upstream shuffle files once a table is written."""

    _options = _TABLE_OPTIONS

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        path = self.new_path(purpose)
        with borrowed(
            self.spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            df.write.options(**self._options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class PlainEncodedWorkspace(ScratchWorkspace):
    """A scratch workspace for high-cardinality tables, which don't benefit from dictionary encoding."""

    _options = _TABLE_OPTIONS | {"parquet.enable.dictionary": "false"}


class UncompressedWorkspace(ScratchWorkspace):
    """A scratch workspace for tables of hashes, which don't benefit from dictionary encoding or compression."""

    _options = _TABLE_OPTIONS | {
        "compression": "none",
        "parquet.enable.dictionary": "false",
    }


def documents(rows: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and drop null ids, keeping all columns. Shuffles only the ids unless duplicates exist."""
    apply_default_settings(
        tune_session(rows.sparkSession), _BATCH_SETTINGS | _READ_SETTINGS
    )
    rows = rows.filter(F.col("doc_id").isNotNull())
    if rows.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows
    versions_df = rows.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.to_json("row")))
    return versions_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return deduplicated documents as non-null (doc_id, text), followed by `extra_columns`."""
    return documents(docs_df).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def select_utf8_texts(docs_df: DataFrame) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 with U+FFFD, for operators that work on characters."""
    return select_texts(docs_df).withColumn("text", F.make_valid_utf8("text"))


def total(rows: DataFrame, amount: Column | str) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def get_num_partitions(spark: SparkSession, amount: int, each: int) -> int:
    """Return the partition count for `amount` at a target size of `each`, with at least one partition per core."""
    return max(-(-amount // each), spark.sparkContext.defaultParallelism)


def hash_partition_id(key: Column | str, parts: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), parts)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a join input that grows with the corpus is never broadcast."""
    return rows.hint("merge")


def filter_by_doc_ids(
    rows: DataFrame, ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the `rows` whose `doc_id` appears in `ids`.

    The ids are packed into a bitmap, which is broadcast when small enough so that the texts aren't shuffled;
    otherwise both sides of the join are shuffled.
    """
    ids_by_word = ids.groupBy(F.shiftright("doc_id", 6).alias("word"))
    bitmap_df = ids_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("bits")
    )
    bitmap_df, num_words = workspace.save_counted(bitmap_df, "bitmap")
    doc_id = rows["doc_id"].cast("long")
    is_bit_set = F.getbit(bitmap_df["bits"], doc_id.bitwiseAND(63).cast("int")) == 1
    join_condition = (F.shiftright(doc_id, 6) == bitmap_df["word"]) & is_bit_set
    return rows.join(
        (
            F.broadcast(bitmap_df)
            if num_words <= BROADCAST_WORDS
            else hint_shuffle_join(bitmap_df)
        ),
        join_condition,
        "left_semi",
    )
