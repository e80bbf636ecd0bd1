"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data problems" (2013).
Each partition sends short fingerprints of its texts, sorted and Golomb-coded, to the reducers that own their ranges.
Each reducer replies with a bitmap of those it also received from other senders. Only these candidates' texts are
shuffled and compared byte for byte, so a fingerprint collision costs time but never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    mark_run_starts,
    flatten_binary_column,
    flatten_list_column,
    mark_duplicate_runs,
    to_list_column,
    lengths_to_offsets,
    ragged_indices,
)
from dnsferry.llm.batches import lean_batches, lean_group
from dnsferry.llm.blocks import WHITESPACE, iter_text_blocks
from dnsferry.llm.corpus import (
    ScratchWorkspace,
    documents,
    hint_shuffle_join,
    filter_by_doc_ids,
    select_texts,
)
from dnsferry.llm.exchange import (
    coalesce_arrays,
    get_num_shuffle_partitions,
    make_records,
)
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

_FINGERPRINT_LAYOUT = np.dtype([("fingerprint", "<i8"), ("doc_id", "<i8")])


def find_exact_duplicates(
    docs: DataFrame, workspace: Workspace, ignored: bytes = b"", extra_bits: int = 10
) -> DataFrame:
    """Group documents whose texts are identical after removing the ASCII characters in `ignored`.

    Each group keeps the document with the most code points in its original text, breaking ties by the smallest
    doc_id. Null and empty texts form a group like any other. Returns (doc_id, keep_id, group_size, digest) for
    each document, where digest is the SHA-256 of the normalised text. About one in 2 ** `extra_bits` unique texts
    is shuffled as a false positive. Irregular rows are handled according to the package's conventions.
    """
    texts = select_texts(docs)
    with ScratchWorkspace(docs.sparkSession) as scratch:
        digests, num_docs = scratch.save_counted(
            _compute_digests(texts, ignored), "digests"
        )
        candidates = filter_by_doc_ids(
            texts,
            find_duplicate_candidates(digests, num_docs, extra_bits, scratch),
            scratch,
        )
        grouped = digests.join(
            hint_shuffle_join(_verify_duplicate_groups(candidates, ignored, scratch)),
            "doc_id",
            "left",
        )
        result = grouped.select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "digest",
        )
        return workspace.save(result, "exact_duplicates")


def remove_exact_duplicates(
    docs: DataFrame, workspace: Workspace, ignored: bytes = WHITESPACE
) -> DataFrame:
    """Keep only the canonical document of each `find_exact_duplicates` group, with all its columns."""
    return filter_by_doc_ids(
        documents(docs),
        find_exact_duplicates(docs, workspace, ignored).filter("doc_id = keep_id"),
        workspace,
    )


def golomb_encode(values: np.ndarray) -> bytes:
    """Golomb-encode the gaps between ascending values, using a power-of-two divisor derived from the mean gap.

    The output contains the value count, the remainder bit width, all remainders, and all quotients in unary.
    """
    gaps = np.diff(values, prepend=0)
    width = max(int(gaps.mean()).bit_length() - 1, 0)
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_bits = np.cumsum((gaps >> width) + 1) - 1
    quotients = np.zeros(stop_bits[-1] + 1, np.uint8)
    quotients[stop_bits] = 1
    header = len(values).to_bytes(4, "little") + bytes([width])
    return (
        header + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def golomb_decode(encoded: bytes) -> np.ndarray:
    count = int.from_bytes(encoded[:4], "little")
    width = encoded[4]
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=5))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)


def find_duplicate_candidates(
    digests: DataFrame, num_docs: int, extra_bits: int, workspace: Workspace
) -> DataFrame:
    """Return the doc_ids with a non-unique fingerprint among the `num_docs` rows of `digests` (doc_id, digest)."""
    num_partitions = get_num_shuffle_partitions(digests.sparkSession, num_docs)
    range_size = min(max(num_docs << extra_bits, 1), 1 << 62) // num_partitions + 1

    def iter_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            prefixes = flatten_binary_column(batch["digest"])[0].view("<u8")[::4]
            yield make_records(
                _FINGERPRINT_LAYOUT,
                prefixes % (range_size * num_partitions),
                batch["doc_id"].to_numpy(),
            )

    @lean_batches
    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_fingerprint_messages(entries, range_size)
            for entries in coalesce_arrays(iter_fingerprints(batches))
        )

    messages = digests.mapInArrow(
        build_messages,
        "owner long, code binary, doc_ids array<long>, doubles array<long>",
    )
    messages = workspace.save(
        messages.withColumn("message", F.monotonically_increasing_id()), "messages"
    )
    bitmaps = (
        messages.select("owner", "message", "code")
        .groupBy("owner")
        .applyInArrow(_build_collision_bitmaps, "message long, bits binary")
    )
    # A broadcast join would run both Python steps in one task, leaving each core with a second Python worker permanently.
    joined = messages.select("message", "doc_ids").join(
        hint_shuffle_join(bitmaps), "message"
    )
    return joined.mapInArrow(_decode_flagged_ids, "doc_id long").union(
        messages.select(F.explode("doubles"))
    )


def _encode_fingerprint_messages(
    entries: np.ndarray, range_size: int
) -> pa.RecordBatch:
    """Build one row per reducer: the encoded fingerprints to send, plus their doc_ids and local duplicates, which aren't sent."""
    entries = entries.take(np.argsort(entries["fingerprint"]))
    is_run_start = mark_run_starts(entries["fingerprint"])
    distinct = entries.compress(is_run_start)
    duplicates = entries.compress(mark_duplicate_runs(is_run_start))
    partition_ids, values = np.divmod(distinct["fingerprint"], range_size)
    starts = np.flatnonzero(mark_run_starts(partition_ids))
    duplicate_starts = np.searchsorted(
        duplicates["fingerprint"], partition_ids[starts] * range_size
    )
    return pa.record_batch(
        {
            "owner": partition_ids[starts],
            "code": [golomb_encode(chunk) for chunk in np.split(values, starts[1:])],
            "doc_ids": to_list_column(
                distinct["doc_id"].copy(), np.append(starts, len(distinct))
            ),
            "doubles": to_list_column(
                duplicates["doc_id"].copy(),
                np.append(duplicate_starts, len(duplicates)),
            ),
        }
    )


@lean_group
def _build_collision_bitmaps(received: pa.Table) -> pa.Table:
    """Build a collision bitmap for each of a reducer's messages that shares a fingerprint with another message."""
    decoded = [golomb_decode(encoded) for encoded in received["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    collision_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in decoded])[1:-1],
    )
    bitmaps = [np.packbits(mask).tobytes() for mask in collision_masks]
    return pa.table({"message": received["message"], "bits": bitmaps}).filter(
        [mask.any() for mask in collision_masks]
    )


@lean_batches
def _decode_flagged_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, offsets = flatten_list_column(batch["doc_ids"])
        bitmaps, bitmap_offsets = flatten_binary_column(batch["bits"])
        message_idx, bit_idx = ragged_indices(np.diff(offsets))
        is_set = np.unpackbits(bitmaps).view(bool)[
            8 * bitmap_offsets[message_idx] + bit_idx
        ]
        yield pa.record_batch({"doc_id": doc_ids.filter(is_set)})


def _normalise_texts(batch: pa.RecordBatch, ignored: bytes) -> list[bytes]:
    return [
        text.translate(None, ignored)
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]


def _compute_digests(texts: DataFrame, ignored: bytes) -> DataFrame:
    @lean_batches
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_blocks(batches):
            digests = [
                hashlib.sha256(text).digest()
                for text in _normalise_texts(batch, ignored)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "digest": digests})

    return texts.mapInArrow(hash_texts, "doc_id long, digest binary")


def _verify_duplicate_groups(
    candidates: DataFrame, ignored: bytes, workspace: Workspace
) -> DataFrame:
    """Group candidates by their normalised bytes and return (doc_id, keep_id, group_size)."""

    @lean_batches
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_blocks(batches):
            yield batch.drop_columns("text").append_column(
                "bytes", pa.array(_normalise_texts(batch, ignored))
            )

    candidates = candidates.withColumn("chars", F.length("text"))
    candidates = workspace.save(
        candidates.mapInArrow(normalise, "doc_id long, chars int, bytes binary"),
        "suspects",
    )
    keep_id = F.min(F.struct(-F.col("chars"), "doc_id"))["doc_id"]
    groups = candidates.groupBy("bytes").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_join(candidates, hint_shuffle_join(groups), "bytes").select(
        "doc_id", "keep_id", "group_size"
    )
