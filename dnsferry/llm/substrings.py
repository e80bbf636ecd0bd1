"""Exact substring deduplication: long repeats are found as adjacent entries in a sharded suffix array.

A window is a substring of the minimum match length. Its anchor is its minimizer, the lowest hash among its k-grams.
Identical windows have the same anchor, so the suffixes starting at them can be sharded by anchor and sorted
independently. Consecutive windows usually share an anchor and are shuffled together as one text segment. A segment
whose anchor is unique cannot repeat and is not shuffled. Identical segments are counted and sorted only once.

A passage shared by very many documents still causes skew, because its anchor gets a distinct segment for every
surrounding context. The segments of a skewed anchor are re-split using longer k-grams, and ultimately whole windows,
until they fit in a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    LOW_BYTE_MASKS,
    mark_run_starts,
    flatten_list_column,
    ragged_indices,
    find_true_spans,
    sliding_byte_windows,
)
from dnsferry.llm.batches import lean_batches, lean_group
from dnsferry.llm.blocks import TextBlock, to_text_block, iter_text_blocks
from dnsferry.llm.corpus import (
    ScratchWorkspace,
    documents,
    hint_shuffle_join,
    filter_by_doc_ids,
    get_num_partitions,
    hash_partition_id,
    select_texts,
    total,
)
from dnsferry.llm.exchange import make_records, find_shared_key_entries
from dnsferry.llm.suffixes import SuffixSorter
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

_SEGMENT_LAYOUT = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_SEGMENT_SCHEMA = "anchor long, doc_id long, start long, text binary"
_HASH_BATCH_SIZE = 1 << 15


def find_repeated_spans(
    docs: DataFrame, workspace: Workspace, length: int = 200, shard_bytes: int = 1 << 22
) -> DataFrame:
    """Find all byte ranges covered by a substring of `length` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A substring never crosses a document boundary, but it may repeat within a
    document, even overlapping itself, and every occurrence is included. Returns (doc_id, spans) for documents with
    repeats, where spans lists the maximal ranges in order as (start, end), end exclusive. Texts shorter than `length`
    have no spans. Each task sorts about `shard_bytes` of text at a time. Malformed rows are handled according to the
    package-level rules.
    """
    if length < 1:
        raise ValueError("length must be positive")
    with ScratchWorkspace(docs.sparkSession) as scratch:
        num_kgrams, span_dfs = length - length // 4, []
        segments = _find_candidate_segments(
            select_texts(docs), length, num_kgrams, scratch
        )
        while True:
            distinct_segments = (
                segments.groupBy("anchor", "text")
                .count()
                .withColumn("size", F.length("text"))
            )
            distinct_segments = scratch.save(distinct_segments, "distinct_pieces")
            anchor_sizes = distinct_segments.groupBy("anchor").agg(
                F.sum("size").alias("load")
            )
            skewed_anchors = anchor_sizes.filter(
                (F.col("load") > shard_bytes) & F.lit(num_kgrams > 1)
            )
            skewed_anchors, num_skewed = scratch.save_counted(
                skewed_anchors, "crowded_anchors"
            )
            span_dfs.append(
                _find_duplicate_spans(
                    segments,
                    distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
                    length,
                    shard_bytes,
                )
            )
            if num_skewed == 0:
                return workspace.save(
                    _merge_overlapping_spans(
                        scratch.save(reduce(DataFrame.union, span_dfs), "covered")
                    ),
                    "spans",
                )
            num_kgrams = max(num_kgrams // 8, 1)
            segments = scratch.save(
                _resplit_chunks(
                    segments.join(skewed_anchors, "anchor", "left_semi"),
                    length,
                    num_kgrams,
                ),
                "pieces",
            )


def strip_span_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) for each document.

    `kept` holds the bytes outside the document's spans, as returned by `find_repeated_spans`.
    """
    with_spans = select_texts(docs).join(hint_shuffle_join(spans), "doc_id", "left")
    return with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remainder(F.col("text"), F.col("spans"), lambda part: part).alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans returned by `find_repeated_spans` from each document's text, preserving all columns.

    A character partly covered by a span is removed entirely. Documents that lose all their text are dropped.
    Documents without spans are returned unchanged, even if their text is null.
    """
    rows = (
        documents(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(hint_shuffle_join(spans), "doc_id", "left")
    )
    has_spans = F.col("spans").isNotNull()
    original_text = F.col("row.text").cast("string")
    cleaned_text = _remainder(
        F.when(has_spans, original_text), F.col("spans"), _drop_partial_characters
    ).cast("string")
    rows = rows.withColumn(
        "row",
        F.col("row").withField(
            "text", F.when(has_spans, cleaned_text).otherwise(original_text)
        ),
    )
    return rows.select(
        F.inline(F.when(~has_spans | (F.col("row.text") != ""), F.array("row")))
    )


def _drop_partial_characters(part: bytes) -> bytes:
    return part.decode("utf-8", "ignore").encode()


def _remainder(
    text: Column, spans: Column, clean_part: Callable[[bytes], bytes]
) -> Column:
    """Concatenate the byte ranges of `text` outside `spans`, applying `clean_part` to each range."""

    def remove_spans(data: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(data)]
        return b"".join(clean_part(data[start:end]) for start, end in zip(starts, ends))

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [remove_spans(data or b"", doc_spans or []) for data, doc_spans in rows],
            pa.binary(),
        )

    return F.arrow_udf(remove_spans_batch, "binary")(text.cast("binary"), spans)


def _anchors(data: np.ndarray, length: int, num_kgrams: int) -> np.ndarray:
    """Return the anchor of each window of `data`: the minimum hash among its `num_kgrams` k-grams."""
    kgram_size = length - num_kgrams + 1
    width = min(kgram_size, 8)
    hashes = (
        sliding_byte_windows(data, "<u8")[: len(data) - width + 1]
        & LOW_BYTE_MASKS[width]
    ) * 0x9E3779B97F4A7C15
    while step := min(width, kgram_size - width):
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        ) * 0xBF58476D1CE4E5B9
        width += step
    width = 1
    while step := min(width, num_kgrams - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _segment_by_anchor(
    block: TextBlock, length: int, num_kgrams: int
) -> tuple[np.ndarray, ...]:
    """Group a block's windows into segments by anchor. Returns each segment's anchor, text index, start and size."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(block.data) - length + 1, _HASH_BATCH_SIZE):
        batch_anchors = _anchors(
            block.data[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1],
            length,
            num_kgrams,
        )
        run_starts = np.flatnonzero(mark_run_starts(batch_anchors))
        positions.append(batch_start + run_starts)
        anchors.append(batch_anchors[run_starts])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)

    start_limits = np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [positions[mark_run_starts(anchors)], block.offsets, start_limits]
        )
    )
    boundaries = boundaries[mark_run_starts(boundaries)]
    text_idx = np.searchsorted(block.offsets, boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] < start_limits[text_idx], np.diff(boundaries), 0
    )
    # One occurrence of an anchor falls in `num_kgrams` windows. Longer runs come from periodic text and are split.
    run_idx, split_idx = ragged_indices(-(-window_counts // num_kgrams))
    starts = boundaries[run_idx] + split_idx * num_kgrams
    sizes = (
        np.minimum(window_counts[run_idx] - split_idx * num_kgrams, num_kgrams)
        + length
        - 1
    )
    return (
        anchors[np.searchsorted(positions, starts, "right") - 1].view(np.int64),
        text_idx[run_idx],
        starts,
        sizes,
    )


def _may_repeat_within(
    raw: bytes, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Flag segments that may contain a window twice: those where the bytes common to all windows recur later on."""
    bounds = zip(
        (starts + sizes - length).tolist(),
        (starts + length).tolist(),
        (starts + sizes).tolist(),
    )
    return np.array(
        [
            raw.find(raw[common_start:common_end], common_start + 1, end) >= 0
            for common_start, common_end, end in bounds
        ],
        bool,
    )


def _build_segment_batch(
    anchors: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, texts: list[bytes]
) -> pa.RecordBatch:
    columns = {
        "anchor": anchors,
        "doc_id": doc_ids,
        "start": starts,
        "text": pa.array(texts, pa.binary()),
    }
    return pa.record_batch(columns)


def _slice_bytes(
    block: TextBlock, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    raw = block.data.tobytes()
    return [
        raw[start:end] for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]


def _find_candidate_segments(
    texts: DataFrame, length: int, num_kgrams: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Return the segments of the corpus that may contain a repeated window, as rows of `_SEGMENT_SCHEMA`."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows, block in iter_text_blocks(batches):
            anchors, text_idx, starts, sizes = _segment_by_anchor(
                block, length, num_kgrams
            )
            doc_ids = rows["doc_id"].to_numpy()[text_idx]
            entries = make_records(
                _SEGMENT_LAYOUT,
                anchors,
                doc_ids,
                starts - block.offsets[text_idx],
                sizes,
            )
            yield entries
            # Emit segments with possible internal repeats twice, so that their anchors count as shared.
            yield entries.compress(
                _may_repeat_within(block.data.tobytes(), starts, sizes, length)
            )

    @lean_batches
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches):
            segments, offsets = flatten_list_column(rows["pieces"])
            anchors, starts, sizes = (field.to_numpy() for field in segments.flatten())
            text_idx, _ = ragged_indices(np.diff(offsets))
            segment_texts = _slice_bytes(block, block.offsets[text_idx] + starts, sizes)
            yield _build_segment_batch(
                anchors, rows["doc_id"].take(text_idx), starts, segment_texts
            )

    estimated_entries = 2 * total(texts, F.octet_length("text")) // (num_kgrams + 1)
    with ScratchWorkspace(texts.sparkSession) as exchange_scratch:
        shared_entries = find_shared_key_entries(
            texts, locate_segments, _SEGMENT_LAYOUT, estimated_entries, exchange_scratch
        )
        candidates = shared_entries.groupBy("doc_id").agg(
            F.collect_set(F.struct("key", "start", "size")).alias("pieces")
        )
        candidates = scratch.save(candidates, "wanted_pieces")
    candidate_docs = filter_by_doc_ids(texts, candidates, scratch).join(
        hint_shuffle_join(candidates), "doc_id"
    )
    return scratch.save(
        candidate_docs.mapInArrow(extract_segments, _SEGMENT_SCHEMA), "pieces"
    )


def _resplit_chunks(segments: DataFrame, length: int, num_kgrams: int) -> DataFrame:
    @lean_batches
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches):
            anchors, text_idx, starts, sizes = _segment_by_anchor(
                block, length, num_kgrams
            )
            starts_in_doc = (
                rows["start"].to_numpy()[text_idx] + starts - block.offsets[text_idx]
            )
            yield _build_segment_batch(
                anchors,
                rows["doc_id"].take(text_idx),
                starts_in_doc,
                _slice_bytes(block, starts, sizes),
            )

    return segments.mapInArrow(split_segments, _SEGMENT_SCHEMA)


def _find_duplicate_spans(
    segments: DataFrame, distinct_segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Suffix-sort `distinct_segments` to find repeats, and return (doc_id, start, end) for each one in `segments`."""

    @lean_group
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        block = to_text_block(shard["text"])
        segment_idx, window_offsets = ragged_indices(
            np.diff(block.offsets) - length + 1
        )
        positions = block.offsets[segment_idx] + window_offsets
        is_repeated = SuffixSorter(block.data).repeats(positions, length)
        is_repeated[positions[(shard["count"].to_numpy() > 1)[segment_idx]]] = True
        starts, ends = find_true_spans(is_repeated, block.offsets)
        segment_idx = np.searchsorted(block.offsets, starts, "right") - 1
        start_offsets = starts - block.offsets[segment_idx]
        end_offsets = ends - block.offsets[segment_idx] + length - 1
        return pa.table(
            {
                "digest": shard["digest"].take(segment_idx),
                "skip": start_offsets,
                "reach": end_offsets,
            }
        )

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    shard_id = hash_partition_id(
        "anchor",
        get_num_partitions(
            segments.sparkSession, total(distinct_segments, "size"), shard_bytes
        ),
    ).alias("shard")
    shards = distinct_segments.select(shard_id, digest, "text", "count").groupBy(
        "shard"
    )
    repeats = shards.applyInArrow(
        find_shard_repeats, "digest binary, skip long, reach long"
    )
    occurrences = skew_join(
        segments.select("doc_id", "start", digest), hint_shuffle_join(repeats), "digest"
    )
    return occurrences.selectExpr(
        "doc_id", "start + skip AS start", "start + reach AS end"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    with_span_ids = with_gap_flags.withColumn(
        "span", F.count_if("after_gap").over(doc_window)
    )
    merged = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
