"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct normalised line gets a SimHash of its words (Charikar, 2002), which is split into blocks. By the
pigeonhole principle, two hashes whose Hamming distance is less than the number of blocks share a whole block, and
many more distant pairs do too. Lines that collide on a block are linked if their edit similarity is high enough,
and only the first occurrence in each connected component is kept.

Lines have so few words that changing one would flip bits in nearly every block. Each word therefore contributes to
only some blocks, chosen by a covering code (see Pagh, "Locality-sensitive hashing without false negatives", 2016).

SimHash blocks miss short lines and lines with several changed words. LSH bands of character n-grams cover those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    flatten_list_column,
    argsort_hashes,
    to_list_column,
    mix64,
    lengths_to_offsets,
    ragged_indices,
    find_runs,
)
from dnsferry.llm.batches import lean_batches
from dnsferry.llm.blocks import (
    ALPHANUMERIC,
    TextBlock,
    Words,
    to_text_block,
    iter_text_blocks,
)
from dnsferry.llm.buckets import find_shared_buckets
from dnsferry.llm.characters import (
    MAX_BANDS,
    SKETCH_BYTES,
    compute_band_keys,
    compute_sketches,
)
from dnsferry.llm.corpus import (
    UncompressedWorkspace,
    PlainEncodedWorkspace,
    ScratchWorkspace,
    hint_shuffle_join,
    filter_by_doc_ids,
    get_num_partitions,
    select_utf8_texts,
)
from dnsferry.llm.exchange import make_records, find_shared_key_entries
from dnsferry.llm.features import count_features
from dnsferry.llm.hubs import cluster_by_edit_distance
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

_NON_ALPHANUMERIC_TO_SPACE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_BLOCK_LAYOUT = np.dtype([("key", "<i8"), ("number", "<i8")])
# Shuffle bands in batches to limit the disk space used by their keys.
_BAND_BATCH_SIZE = 16
_KEYS_PER_TASK = 1 << 20
# Length-7 simplex code: each codeword covers four of seven blocks, and any two codewords leave a block uncovered.
_BLOCK_MEMBERSHIP = np.array(
    [
        [(block & codeword).bit_count() % 2 for codeword in range(1, 8)]
        for block in range(1, 8)
    ],
    bool,
)


def is_in_simhash_block(block: int, word_hashes: np.ndarray) -> np.ndarray:
    """Return whether each 32-bit word hash contributes to `block`. Codewords are reassigned every seven blocks."""
    block_group, row = divmod(block, 7)
    return _BLOCK_MEMBERSHIP[row].take(
        (word_hashes * pow(7, block_group, 1 << 31) & 0xFFFFFFFF) * 7 >> 32
    )


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings that determine when two lines are duplicates.

    More `blocks` improve recall. Random collisions occur at a rate of one in 2 ** `block_bits` per block, so that
    number should exceed the number of distinct lines. A candidate pair is linked if its edit similarity,
    1 - Levenshtein distance / length of the longer line, is at least `min_similarity`.

    With seven or more blocks, replacing one word leaves at least one block unchanged, so the two lines collide.
    The exception is a block with fewer than `min_voters` contributing words. It falls back to all words, so that a few
    common ones cannot match unrelated lines. Lines of up to about twice that many words may therefore share no block.

    Lines also collide on each of `bands` with probability J ** 4, where J is their character n-gram Jaccard similarity.
    More bands help when edits are spread across a line and leave few n-grams intact.
    """

    blocks: int = 8
    block_bits: int = 32
    min_similarity: float = 0.8
    min_voters: int = 6
    bands: int = 96

    def __post_init__(self) -> None:
        if (
            self.blocks < 1
            or self.block_bits not in range(8, 65, 8)
            or self.blocks * self.block_bits % 64
        ):
            raise ValueError(
                "blocks must be 1 to 8 bytes wide and fill whole 64-bit words together"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        if not 1 <= self.bands <= MAX_BANDS:
            raise ValueError(f"bands must be from 1 to {MAX_BANDS}")

    @property
    def hash_words(self) -> int:
        return self.blocks * self.block_bits // 64

    def simhashes(self, words: Words) -> np.ndarray:
        """Return a SimHash row of int64s per line with words. Each bit is a majority vote of its block's words."""
        distinct = count_features(words.text, (words.hashes >> 32).view(np.int64))
        starts, sizes = find_runs(mark_run_starts(distinct.text))
        hashes = [
            mix64(distinct.features + (i + 1 << 32)) for i in range(self.hash_words)
        ]
        # Count eight bit positions at once, using each byte of an integer as a counter for up to 255 votes.
        line_idx, chunk_idx = ragged_indices(-(-sizes // 255))
        chunk_starts = starts[line_idx] + 255 * chunk_idx
        is_continuation = chunk_idx > 0
        majority_bits = np.empty((len(starts), self.blocks, self.block_bits), bool)
        for block, block_bytes in enumerate(
            np.arange(8 * self.hash_words).reshape(self.blocks, -1).tolist()
        ):
            in_block = is_in_simhash_block(block, distinct.features)
            n_block_words = np.add.reduceat(in_block, starts, dtype=np.int32)
            use_all_words = n_block_words < self.min_voters
            vote_masks = (in_block | np.repeat(use_all_words, sizes)) * np.uint64(
                0x0101010101010101
            )
            sums = [
                np.add.reduceat(
                    hashes[byte // 8] >> byte % 8 & vote_masks, chunk_starts
                )
                for byte in block_bytes
            ]
            votes = np.stack(sums, axis=1).view(np.uint8)
            totals = votes[~is_continuation].astype(np.int32)
            np.add.at(totals, line_idx[is_continuation], votes[is_continuation])
            majority_bits[:, block] = (
                totals
                > np.where(use_all_words, sizes, n_block_words).astype(np.int32)[
                    :, None
                ]
                // 2
            )
        return np.packbits(majority_bits).view(np.int64).reshape(-1, self.hash_words)

    def block_keys(self, simhashes: np.ndarray) -> np.ndarray:
        """Return a key for each block of each hash. Equal keys mean the same bits in the same block."""
        padded = np.zeros((len(simhashes), self.blocks, 8), np.uint8)
        padded[:, :, : self.block_bits // 8] = simhashes.view(np.uint8).reshape(
            -1, self.blocks, self.block_bits // 8
        )
        return padded.view(np.int64)[:, :, 0] * (self.blocks | 1) + np.arange(
            self.blocks
        )

    def allowed_edits(self, left_length: Column, right_length: Column) -> Column:
        return F.floor(
            F.greatest(left_length, right_length) * (1 - self.min_similarity) + 1e-6
        ).cast("int")

    def edit_limit(self, longer_length: np.ndarray) -> np.ndarray:
        """Compute `allowed_edits` with NumPy, for use inside a task."""
        return np.floor(longer_length * (1 - self.min_similarity) + 1e-6).astype(
            np.int64
        )


def find_duplicate_lines(
    docs: DataFrame, workspace: Workspace, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return (doc_id, removed) for documents that repeat an earlier line; `removed` holds zero-based line numbers.

    Text is split on line feeds. Each line is normalised to lowercase words, split on non-alphanumeric ASCII
    characters, and exact duplicates are identified by a 64-bit hash. A line without words is never a duplicate.
    The earliest occurrence in each cluster is the one with the smallest doc_id and line number.
    """
    texts = select_utf8_texts(docs)
    with PlainEncodedWorkspace(docs.sparkSession) as scratch:
        occurrences, candidates = _find_candidate_lines(texts, config, scratch)
        labels = _cluster_similar_lines(texts, occurrences, candidates, config, scratch)
        grouped = occurrences.join(hint_shuffle_join(labels), "id", "left")
        grouped = grouped.select(
            F.coalesce("component", "id").alias("group"), "doc_id", "line"
        )
        grouped = scratch.save(grouped, "grouped_lines")
        group_stats = grouped.groupBy("group").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
        repeated = skew_join(
            grouped, hint_shuffle_join(group_stats.filter("count > 1")), "group"
        )
        previous_group = F.lag("group").over(
            Window.partitionBy("doc_id").orderBy("group", "line")
        )
        duplicates = repeated.withColumn("previous", previous_group).filter(
            "doc_id != first OR previous = group"
        )
        removed = duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("line")).alias("removed")
        )
        return workspace.save(removed, "repeated_lines")


def remove_duplicate_lines(
    docs: DataFrame, workspace: Workspace, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return (doc_id, n_lines, removed, text) for each document, dropping the lines found by `find_duplicate_lines`.

    An empty or null text is one line without words. Malformed rows are handled according to the package conventions.
    """

    def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_text_blocks(batches):
            lines, offsets = _split_lines(rows)
            keep_mask = np.ones(len(lines), bool)
            keep_mask[_to_flat_line_indices(rows["removed"], offsets)] = False
            remaining = to_list_column(
                lines.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
            )
            columns = {
                "n_lines": np.diff(offsets),
                "removed": rows["removed"],
                "text": pc.binary_join(remaining, "\n"),
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **columns})

    marked = select_utf8_texts(docs).join(
        hint_shuffle_join(find_duplicate_lines(docs, workspace, config)),
        "doc_id",
        "left",
    )
    marked = marked.withColumn("removed", F.coalesce("removed", F.array()))
    return marked.mapInArrow(
        drop_lines, "doc_id long, n_lines long, removed array<long>, text string"
    )


def _split_lines(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return flatten_list_column(pc.split_pattern(rows["text"].cast(pa.string()), "\n"))


def _to_flat_line_indices(
    line_numbers: pa.ListArray, offsets: np.ndarray
) -> np.ndarray:
    """Convert per-text line numbers to indices into the flattened array of all lines."""
    line_numbers, list_offsets = flatten_list_column(line_numbers)
    return np.repeat(offsets[:-1], np.diff(list_offsets)) + line_numbers.to_numpy()


def _hash_lines(words: Words) -> np.ndarray:
    """Return an order-sensitive hash of each line's words, skipping lines without words."""
    positional_hashes = mix64(words.hashes + mix64(ragged_indices(words.counts)[1]))
    return np.add.reduceat(
        positional_hashes, np.flatnonzero(mark_run_starts(words.text))
    ).view(np.int64)


def _normalise_lines(block: TextBlock, words: Words) -> pa.Array:
    """Join each line's words with single spaces, skipping lines without words."""
    translated = block.translated(_NON_ALPHANUMERIC_TO_SPACE)
    is_first_word = mark_run_starts(words.text)
    keep_mask = translated != ord(" ")
    keep_mask[words.starts[~is_first_word] - 1] = True
    lengths = np.add.reduceat(words.lengths + 1, np.flatnonzero(is_first_word)) - 1
    return to_binary_column(translated[keep_mask], lengths_to_offsets(lengths)).cast(
        pa.string()
    )


def _matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _fingerprint_lines(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_text_blocks(batches):
            lines, offsets = _split_lines(rows)
            block = to_text_block(pc.utf8_lower(lines))
            words = block.words(ALPHANUMERIC)
            text_idx, line_numbers = (
                values[words.counts > 0] for values in ragged_indices(np.diff(offsets))
            )
            columns = {
                "line": line_numbers,
                "id": _hash_lines(words),
                "simhash": _matrix_to_binary_column(config.simhashes(words)),
            }
            sketches, sketch_offsets = compute_sketches(
                _normalise_lines(block, words).to_pylist(), config.min_similarity
            )
            columns["sketches"] = to_binary_column(
                sketches.ravel(), sketch_offsets * SKETCH_BYTES
            )
            yield pa.record_batch({"doc_id": rows["doc_id"].take(text_idx), **columns})

    return texts.mapInArrow(
        compute_fingerprints,
        "doc_id long, line long, id long, simhash binary, sketches binary",
    )


def _find_shared_blocks(
    distinct_lines: DataFrame,
    n_lines: int,
    config: LineMatchConfig,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Return (bucket, number) for each SimHash block that one of `distinct_lines` shares with another."""

    def emit_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            keys = config.block_keys(
                flatten_binary_column(batch["simhash"])[0]
                .view(np.int64)
                .reshape(-1, config.hash_words)
            )
            yield make_records(
                _BLOCK_LAYOUT,
                keys.ravel(),
                np.repeat(batch["number"].to_numpy(), config.blocks),
            )

    with UncompressedWorkspace(distinct_lines.sparkSession) as exchange:
        hashes = distinct_lines.select("number", "simhash")
        shared = find_shared_key_entries(
            hashes, emit_block_keys, _BLOCK_LAYOUT, n_lines * config.blocks, exchange
        )
        shared = exchange.save(shared, "shared_keys")
        bucket_ids = shared.groupBy("key").agg(
            F.bit_xor(F.xxhash64("number")).alias("bucket")
        )
        return scratch.save(
            skew_join(shared, hint_shuffle_join(bucket_ids), "key").select(
                "bucket", "number"
            ),
            "buckets",
        )


def _find_shared_bands(
    distinct_lines: DataFrame,
    n_lines: int,
    config: LineMatchConfig,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Return (bucket, number) for each LSH band that one of `distinct_lines` shares with another."""

    def get_band_keys(
        batch: pa.RecordBatch, bands: range
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_column(batch["sketches"])
        row_ids = np.repeat(
            batch["number"].to_numpy(), np.diff(offsets) // SKETCH_BYTES
        )
        return row_ids, compute_band_keys(data.reshape(-1, SKETCH_BYTES), bands)

    sketches = distinct_lines.select("number", "sketches")
    bucket_dfs = []
    for start in range(0, config.bands, _BAND_BATCH_SIZE):
        band_batch = range(start, min(start + _BAND_BATCH_SIZE, config.bands))
        with UncompressedWorkspace(distinct_lines.sparkSession) as exchange:
            bucket_dfs.append(
                scratch.save(
                    find_shared_buckets(
                        sketches, get_band_keys, band_batch, n_lines, exchange
                    ),
                    "buckets",
                )
            )
    return reduce(DataFrame.union, bucket_dfs)


def _group_keys_by_line(shared_buckets: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return (id, keys). Near duplicates share most buckets; those with the same members collapse into one key."""

    @lean_batches
    def collect_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            bucket_ids, row_ids = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            order = argsort_hashes(bucket_ids)
            order = order[argsort_hashes(mix64(row_ids[order]).view(np.int64))]
            order = order[
                mark_run_starts(row_ids[order]) | mark_run_starts(bucket_ids[order])
            ]
            starts, sizes = find_runs(mark_run_starts(row_ids[order]))
            keys = to_list_column(bucket_ids[order], lengths_to_offsets(sizes))
            yield pa.record_batch({"number": row_ids[order[starts]], "keys": keys})

    partitioned = shared_buckets.repartition(
        get_num_partitions(
            shared_buckets.sparkSession, shared_buckets.count(), _KEYS_PER_TASK
        ),
        "number",
    )
    keys = partitioned.select("bucket", "number").mapInArrow(
        collect_keys, "number long, keys array<long>"
    )
    return keys.join(hint_shuffle_join(line_ids), "number").select("id", "keys")


def _find_candidate_lines(
    texts: DataFrame, config: LineMatchConfig, scratch: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, line, id) for each line with words, and (id, keys) for distinct lines that share a bucket.

    Hashes and sketches use far more disk than either result, so each intermediate table is deleted after its last use.
    """
    with PlainEncodedWorkspace(texts.sparkSession) as key_scratch:
        with UncompressedWorkspace(texts.sparkSession) as distinct_scratch:
            with UncompressedWorkspace(texts.sparkSession) as fingerprint_scratch:
                fingerprints, n_lines = fingerprint_scratch.save_counted(
                    _fingerprint_lines(texts, config), "described_lines"
                )
                occurrences = scratch.save(
                    fingerprints.select("doc_id", "line", "id"), "lines"
                )
                distinct_lines = fingerprints.select(
                    "id", "simhash", "sketches"
                ).distinct()
                distinct_lines = distinct_scratch.save(
                    distinct_lines.withColumn(
                        "number", F.monotonically_increasing_id()
                    ),
                    "distinct",
                )
            line_ids = key_scratch.save(
                distinct_lines.select("number", "id"), "line_ids"
            )
            shared_buckets = _find_shared_blocks(
                distinct_lines, n_lines, config, key_scratch
            )
            shared_buckets = shared_buckets.union(
                _find_shared_bands(distinct_lines, n_lines, config, key_scratch)
            )
        return occurrences, scratch.save(
            _group_keys_by_line(shared_buckets, line_ids), "met_lines"
        )


def _cluster_similar_lines(
    texts: DataFrame,
    occurrences: DataFrame,
    candidates: DataFrame,
    config: LineMatchConfig,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Return (id, component) for distinct lines that have a near duplicate. Text is fetched only for `candidates`."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_text_blocks(batches):
            lines, offsets = _split_lines(rows)
            block = to_text_block(
                pc.utf8_lower(lines.take(_to_flat_line_indices(rows["lines"], offsets)))
            )
            words = block.words(ALPHANUMERIC)
            normalised = _normalise_lines(block, words)
            columns = {
                "value": normalised,
                "length": pc.utf8_length(normalised),
                "copies": rows["copies"].flatten(),
            }
            yield pa.record_batch({"id": _hash_lines(words), **columns})

    # All occurrences normalise to the same text, so any one of them can be used.
    location_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.min_by("line", "doc_id").alias("line"),
    ]
    locations = occurrences.groupBy("id").agg(
        *location_aggs, F.count("*").alias("copies")
    )
    locations = scratch.save(
        locations.join(
            hint_shuffle_join(candidates.select("id")), "id", "left_semi"
        ).drop("id"),
        "wanted_lines",
    )
    sources = locations.groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "copies")).alias("wanted")
    )
    sources = sources.select(
        "doc_id", F.col("wanted.line").alias("lines"), "wanted.copies"
    )
    sources = filter_by_doc_ids(texts, locations, scratch).join(
        hint_shuffle_join(sources), "doc_id"
    )
    lines = scratch.save(
        sources.mapInArrow(
            extract_lines, "id long, value string, length int, copies long"
        ),
        "candidates",
    )
    return cluster_by_edit_distance(lines, candidates, config, scratch)
