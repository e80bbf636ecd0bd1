"""Build packed training sequences from raw documents: quality filtering, three deduplication stages, and packing.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. Every stage except
the last preserves its input columns. Nulls, duplicate rows and empty tables are handled as described in
`dnsferry.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.corpus import ScratchWorkspace
from dnsferry.llm.exact import remove_exact_duplicates
from dnsferry.llm.jaccard import remove_near_duplicates
from dnsferry.llm.substrings import find_repeated_spans, remove_repeated_spans
from dnsferry.llm.tables import MIN_SCORE, CorpusTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Keep all if there are none."""
    return (
        CorpusTables(spark, sf_dir)
        .quality_classifier()
        .accepted(docs, ScratchWorkspace(spark), MIN_SCORE)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Keep the longest, or the first in case of a tie."""
    return remove_exact_duplicates(docs, ScratchWorkspace(spark))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on five-word shingles, and keep the first of each cluster."""
    return remove_near_duplicates(docs, ScratchWorkspace(spark), words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and recompute n_chars. Drop documents that become empty."""
    deduped = remove_repeated_spans(
        docs, find_repeated_spans(docs, ScratchWorkspace(spark), length=200)
    )
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        F.coalesce(
            F.length("text").cast(deduped.schema["n_chars"].dataType), "n_chars"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return CorpusTables(spark, sf_dir).packed(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet for the next."""
    tables = CorpusTables(spark, sf_dir)
    docs = tables["documents"]
    for name, stage in STAGES:
        docs = tables.workspace.save(stage(spark, docs, sf_dir), name)
    return docs
