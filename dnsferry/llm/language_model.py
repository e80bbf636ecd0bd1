"""Document likelihood under two corpus language models: byte-level context-tree weighting and word unigrams.

Both models grow with the corpus, so neither is broadcast. Documents are hash-partitioned into shards. Each shard
sends its distinct words and byte n-grams, with their training counts, to the partitions that own those keys. It
receives the model values for those keys only, and uses them to score its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dnsferry.llm.arrays import lengths_to_offsets, sum_by_key
from dnsferry.llm.blocks import iter_text_blocks
from dnsferry.llm.context_tree import (
    MAX_DEPTH,
    MIN_DEPTH,
    encode_ngrams,
    symbol_log_probabilities,
)
from dnsferry.llm.corpus import (
    ScratchWorkspace,
    get_num_partitions,
    hash_partition_id,
    select_texts,
    total,
)
from dnsferry.llm.exchange import (
    COUNT_LAYOUT,
    PACKET_SCHEMA,
    lookup_packet_keys,
    sum_packet_counts,
    pack_entries,
    make_records,
    unpack_entries,
)
from dnsferry.storage.workspace import Workspace

_WORD_RESPONSE_LAYOUT = np.dtype([("key", "<i8"), ("value", "<i8")])
_NGRAM_RESPONSE_LAYOUT = np.dtype([("key", "<i8"), ("value", "<f4")])
_SUM_SCHEMA = "doc_id long, trained boolean, n_bytes long, n_words long, n_known long, log_counts double, score double"


def score_documents(
    docs: DataFrame,
    workspace: Workspace,
    training: Column,
    depth: int = 5,
    bundle_bytes: int = 1 << 24,
) -> DataFrame:
    """Train on the documents where `training` is true, then score all documents. A-Z is lowercased throughout.

    Returns one row per document with doc_id, `trained`, and:
    - score: the log10 probability of its bytes and end-of-text (EOT) marker under context-tree weighting with up to
      `depth` bytes of context. bits_per_byte is the resulting code length per byte, counting EOT as one byte.
    - base_score: the log10 probability of its n_tokens tokens, of which n_known occur in training, under a unigram
      model with add-one smoothing and an extra out-of-vocabulary type. Tokens are words split on ASCII whitespace and
      identified by 64-bit hash, plus EOT. train_tokens is the total token count of the training documents.

    An empty or null text consists of EOT only. Without training documents, each byte costs eight bits. Malformed rows
    are handled according to the package conventions.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between {MIN_DEPTH} and {MAX_DEPTH}")
    texts = select_texts(docs, trained=F.coalesce(training, F.lit(False)))
    n_partitions = get_num_partitions(
        docs.sparkSession,
        total(texts, F.octet_length("text") + depth + 1),
        bundle_bytes,
    )
    shards = texts.withColumn(
        "sender", hash_partition_id("doc_id", n_partitions)
    ).groupBy("sender")

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _sum_document_scores(shard, responses, depth)

    with ScratchWorkspace(docs.sparkSession) as scratch:
        responses, n_words, vocab_size = _fit_and_query_models(
            shards, n_partitions, depth, scratch
        )
        sums = scratch.save(
            shards.cogroup(responses.groupBy("sender")).applyInArrow(
                score_shard, _SUM_SCHEMA
            ),
            "sums",
        )
        return workspace.save(_scores(sums, n_words, vocab_size), "scores")


def _fit_and_query_models(
    shards: GroupedData, n_partitions: int, depth: int, scratch: ScratchWorkspace
) -> tuple[DataFrame, int, int]:
    """Fit both models and return each shard's lookup responses, the training word count and the vocabulary size."""

    def build_count_packets(shard: pa.Table) -> pa.Table:
        return _counts(shard, depth, n_partitions)

    with ScratchWorkspace(scratch.spark) as exchange:
        packets = exchange.save(
            shards.applyInArrow(
                build_count_packets, f"is_word boolean, sender long, {PACKET_SCHEMA}"
            ),
            "packets",
        )
        word_packets = packets.where("is_word")
        ngram_packets = packets.where("NOT is_word")
        words = exchange.save(sum_packet_counts(word_packets), "words")
        ngrams = symbol_log_probabilities(
            *exchange.save_counted(sum_packet_counts(ngram_packets), "grams"), depth
        )
        word_responses = lookup_packet_keys(
            word_packets,
            words.withColumnRenamed("count", "value"),
            _WORD_RESPONSE_LAYOUT,
        )
        ngram_responses = lookup_packet_keys(
            ngram_packets, ngrams, _NGRAM_RESPONSE_LAYOUT
        )
        responses = word_responses.withColumn("is_word", F.lit(True)).union(
            ngram_responses.select("*", F.lit(False))
        )
        n_words, vocab_size = words.agg(
            F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
        ).first()
        return scratch.save(responses, "replies"), n_words, vocab_size


def _iter_block_keys(
    shard: pa.Table, depth: int
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield the rows of each block in a shard, with (keys, key count per text) for its words and its n-grams."""
    for rows, block in iter_text_blocks(shard.to_batches(), 1 << 21):
        block = block.lowered()
        words = block.words()
        yield rows, [
            (words.hashes.view(np.int64), words.counts),
            (encode_ngrams(block, depth), np.diff(block.offsets) + 1),
        ]


def _counts(shard: pa.Table, depth: int, n_partitions: int) -> pa.Table:
    """Build packets of a shard's distinct keys and counts. Keys seen only outside training documents get count 0."""
    key_counts = [(np.empty(0, np.int64),) * 2] * 2
    for rows, keys_by_model in _iter_block_keys(shard, depth):
        for model_idx, (keys, sizes) in enumerate(keys_by_model):
            is_training = np.repeat(
                rows["trained"].to_numpy(zero_copy_only=False), sizes
            )
            train_key_counts = np.unique(keys[is_training], return_counts=True)
            holdout_keys, holdout_counts = np.unique(
                keys[~is_training], return_counts=True
            )
            key_counts[model_idx] = sum_by_key(
                *map(
                    np.concatenate,
                    zip(
                        key_counts[model_idx],
                        train_key_counts,
                        (holdout_keys, np.zeros_like(holdout_counts)),
                    ),
                )
            )
    tables = []
    for is_word, (keys, counts) in zip((True, False), key_counts):
        packets = pack_entries(make_records(COUNT_LAYOUT, keys, counts), n_partitions)
        metadata = {"is_word": pa.scalar(is_word), "sender": shard["sender"][0]}
        tables.append(
            pa.table(
                {
                    name: pa.repeat(value, len(packets["owner"]))
                    for name, value in metadata.items()
                }
                | packets
            )
        )
    return pa.concat_tables(tables)


def _sum_document_scores(shard: pa.Table, responses: pa.Table, depth: int) -> pa.Table:
    is_word = responses["is_word"].to_numpy()
    words = unpack_entries(responses.filter(is_word), _WORD_RESPONSE_LAYOUT)
    ngrams = unpack_entries(responses.filter(~is_word), _NGRAM_RESPONSE_LAYOUT)
    word_index = pd.Index(words["key"].copy())
    log_counts = np.log10(words["value"] + 1)
    ngram_index = pd.Index(ngrams["key"].copy())
    log_probabilities = ngrams["value"].astype(np.float64)
    batches = []
    for rows, ((word_keys, n_words), (ngram_keys, n_symbols)) in _iter_block_keys(
        shard, depth
    ):
        text_idx = np.repeat(np.arange(len(rows)), n_words)
        word_log_counts = log_counts[word_index.get_indexer(word_keys)]
        sums = {
            "n_bytes": n_symbols - 1,
            "n_words": n_words,
            "n_known": np.bincount(text_idx[word_log_counts > 0], minlength=len(rows)),
            "log_counts": np.bincount(text_idx, word_log_counts, len(rows)).astype(
                np.float64
            ),
            "score": np.add.reduceat(
                log_probabilities[ngram_index.get_indexer(ngram_keys)],
                lengths_to_offsets(n_symbols)[:-1],
            ),
        }
        batches.append(
            pa.record_batch(
                {"doc_id": rows["doc_id"], "trained": rows["trained"], **sums}
            )
        )
    return pa.Table.from_batches(batches)


def _scores(sums: DataFrame, n_words: int, vocab_size: int) -> DataFrame:
    """Compute the final scores, adding one end-of-text token per training document to the unigram model."""
    n_train_docs = sums.where("trained").count()
    n_tokens = F.col("n_words") + 1
    denominator = n_words + n_train_docs + vocab_size + (n_train_docs > 0) + 1
    return sums.select(
        "doc_id",
        "trained",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.log10(F.lit(n_train_docs + 1))
            - n_tokens * F.log10(F.lit(denominator))
        ).alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2)) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )
