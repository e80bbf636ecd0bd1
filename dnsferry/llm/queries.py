"""Queries that run each corpus operator on a full table from a folder of documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.blocks import WHITESPACE
from dnsferry.llm.bpe import decode_documents, encode_documents
from dnsferry.llm.exact import find_exact_duplicates
from dnsferry.llm.jaccard import find_similar_components
from dnsferry.llm.language_model import score_documents
from dnsferry.llm.lines import remove_duplicate_lines
from dnsferry.llm.search import BallTreeIndex, quantise_embedding
from dnsferry.llm.substrings import strip_span_bytes, find_repeated_spans
from dnsferry.llm.tables import MIN_SCORE, QUALITY_FOLD, CorpusTables, HoldoutSplit
from dnsferry.llm.toxicity import ToxicityClassifier

_TOXICITY_FOLD = HoldoutSplit(parts=3, held_out_part=1)
_LANGUAGE_MODEL_FOLD = HoldoutSplit(parts=7, held_out_part=2)


def ngram_jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    tables = CorpusTables(spark, folder)
    return find_similar_components(
        tables["documents"], tables.workspace, words=4, threshold=0.85
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and of the decoded text."""
    tables = CorpusTables(spark, folder)
    return decode_documents(
        encode_documents(tables["documents"], tables.codec), tables.codec
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines that are near-duplicates of earlier lines in the corpus."""
    tables = CorpusTables(spark, folder)
    deduplicated = remove_duplicate_lines(tables["documents"], tables.workspace)
    return deduplicated.select(
        "doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "text"
    )


def hilbert_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences by similarity, and return the pieces of each sequence."""
    tables = CorpusTables(spark, folder)
    return tables.packed(tables["documents"]).drop("ids")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five other embeddings by quantised inner product."""
    tables = CorpusTables(spark, folder)
    vectors = tables["embeddings"].select(
        "vec_id", quantise_embedding(F.col("embedding"), 256).alias("vector")
    )
    return BallTreeIndex(vectors, tables.workspace).search(
        vectors.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, using a classifier trained with one third of the labels held out."""
    tables = CorpusTables(spark, folder)
    model = ToxicityClassifier.fit(
        tables["documents"], tables.training_labels("toxic", _TOXICITY_FOLD)
    )
    return _to_predictions(
        model.score(tables["documents"]), _TOXICITY_FOLD.is_held_out()
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and return per-document counts and a digest of the remaining bytes."""
    tables = CorpusTables(spark, folder)
    stripped = strip_span_bytes(
        tables["documents"],
        find_repeated_spans(tables["documents"], tables.workspace, length=200),
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return stripped.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under models trained with one seventh of the documents held out."""
    tables = CorpusTables(spark, folder)
    scores = score_documents(
        tables["documents"],
        tables.workspace,
        training=~_LANGUAGE_MODEL_FOLD.is_held_out(),
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep from each group."""
    tables = CorpusTables(spark, folder)
    return find_exact_duplicates(
        tables["documents"], tables.workspace, ignored=WHITESPACE
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, using a classifier trained with one quarter of the labels held out."""
    tables = CorpusTables(spark, folder)
    return _to_predictions(
        tables.quality_classifier().score(tables["documents"]),
        QUALITY_FOLD.is_held_out(),
    )


def _to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
