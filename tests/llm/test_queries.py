"""End-to-end tests for the corpus queries and pipeline on directories of Parquet tables."""

from __future__ import annotations

import zlib
from functools import partial
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dnsferry.llm import queries
from dnsferry.session import run_concurrently
from tests.llm import test_language_model, test_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

TABLES = ("documents", "labels", "embeddings")
DEFINITIONS = {
    queries.ngram_jaccard_components: "jaccard_components",
    queries.exact_duplicate_groups: "equal_texts",
    queries.top_inner_products: "highest_inner_products",
}


@pytest.fixture(scope="module")
def folder(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_reference_definition(spark, folder, query):
    assert_matches_definition(query(spark, folder), folder, DEFINITIONS[query])


def test_token_digests(spark, folder, texts, tokenizer):
    tokens_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    joined_ids = {
        doc_id: ",".join(map(str, token_ids))
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == sorted(
        (
            doc_id,
            len(tokens_by_doc[doc_id]),
            sha256(joined_ids[doc_id].encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    )
    segments = collect_sorted_rows(
        queries.hilbert_packing(spark, folder), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in segments) == sum(
        len(token_ids) + 1 for token_ids in tokens_by_doc.values()
    )
    for doc_id, start, length, checksum in segments:
        assert checksum == zlib.crc32(
            np.array([*tokens_by_doc[doc_id], 0], "<u4")[start : start + length]
        )


def test_substring_digests(spark, folder, texts):
    assert collect_sorted_rows(queries.repeated_substrings(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in test_substrings.brute_force(
            texts, 200
        )
    ]


def test_language_model_compresses_held_out_texts(spark, folder, texts):
    scores_df = queries.language_model_scores(spark, folder)
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    lowercased = {doc_id: text.encode().lower() for doc_id, text in texts.items()}
    actual = collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == test_language_model.unigram_scores(lowercased, train_ids)
    held_out_scores = dict(
        collect_sorted_rows(scores_df.filter("held_out"), "doc_id", "bits_per_byte")
    )
    assert set(held_out_scores) == set(texts) - train_ids
    assert np.median(list(held_out_scores.values())) < 3


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_accuracy(spark, sample_root, query, label, least_recall):
    labels_df = spark.read.parquet(str(sample_root / "sf0.1" / "labels.parquet"))
    predictions_df = (
        query(spark, str(sample_root / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_sorted_rows(predictions_df.groupBy(label).avg("predicted"))
    )
    assert positive_rate_by_label[0] < 0.02
    assert positive_rate_by_label[1] > least_recall


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    public_members = [
        query for name, query in vars(queries).items() if not name.startswith("_")
    ]
    entry_points = [
        corpus_pipeline.run,
        *(
            query
            for query in public_members
            if getattr(query, "__module__", "") == queries.__name__
        ),
    ]
    assert (
        run_concurrently(
            spark,
            *(
                lambda query=query: query(spark, str(tmp_path)).count()
                for query in entry_points
            ),
        )
        == [0] * 11
    )


def test_megabyte_sized_texts_are_not_truncated(spark, tokenizer, tmp_path):
    long_text = f"{generate_text(Random(13), 200_000)} {'z' * 100_000}"
    texts = {
        **assign_doc_ids(EDGE_CASE_TEXTS),
        101: long_text,
        102: f"{long_text} ending",
    }
    docs_df = create_corpus_df(spark, texts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr(
        "*", "doc_id & 1 AS quality", "doc_id & 1 AS toxic"
    ).write.parquet(str(tmp_path / "labels.parquet"))

    token_ids = tokenizer.encode(texts[102]).ids
    num_bytes = len(long_text.encode())
    expectations = {
        queries.ngram_jaccard_components: "component_id = 101",
        queries.bpe_round_trip: f"ids_sha256 = '{sha256(','.join(map(str, token_ids)).encode()).hexdigest()}'",
        queries.fuzzy_line_dedup: "n_removed = 1 AND text = ''",
        queries.hilbert_packing: f"start + length = {len(token_ids) + 1}",
        queries.toxicity_scores: "score BETWEEN 0 AND 1",
        queries.repeated_substrings: f"n_removed = {num_bytes} AND n_spans = 1",
        queries.language_model_scores: "n_tokens = 200003 AND score < 0",
        queries.exact_duplicate_groups: "kept AND group_size = 1",
        queries.quality_scores: "score BETWEEN 0 AND 1",
    }

    def count_matching_rows(query) -> int:
        return (
            query(spark, str(tmp_path))
            .filter("doc_id = 102")
            .filter(expectations[query])
            .count()
        )

    assert run_concurrently(
        spark, *(partial(count_matching_rows, query) for query in expectations)
    ) == [1] * len(expectations)


def test_pipeline_applies_every_stage(spark, folder, texts, tokenizer, tmp_path):
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if row["quality"] == 1
    }
    words = " ".join(texts[doc_id] for doc_id in sorted(high_quality_ids)).split()
    rng = Random(11)
    clean_text, passage, text_a, text_b = (
        " ".join(rng.choices(words, k=200)) for _ in range(4)
    )
    # Synthetic documents: one clean, one low-quality, an exact duplicate, a near-duplicate, and two that share a passage.
    synthetic_texts = [
        clean_text,
        text_a.replace(" ", " | "),
        clean_text,
        f"{clean_text} end",
        f"{text_a}.{passage}",
        f"{text_b},{passage}",
    ]
    documents = pq.read_table(f"{folder}/documents.parquet")
    rows = [
        *documents.to_pylist(),
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(synthetic_texts, 1000)
        ),
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, documents.schema), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{folder}/labels.parquet"), tmp_path / "labels.parquet"
    )

    tokens_by_doc = {}
    for doc_id, _, segment in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(segment, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
        if doc_id >= 1000
    }
    assert decoded_texts == {1000: clean_text, 1004: f"{text_a}.", 1005: f"{text_b},"}


def test_filter_stages_handle_edge_cases_and_preserve_schema(spark, folder):
    docs_df = create_corpus_df(spark, assign_doc_ids(EDGE_CASE_TEXTS))
    filter_stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
    for filtered_df in run_concurrently(
        spark, *(partial(stage, spark, docs_df, folder) for stage in filter_stages)
    ):
        assert filtered_df.dtypes == docs_df.dtypes
        doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")]
        assert len(doc_ids) == len(set(doc_ids) - {None})
