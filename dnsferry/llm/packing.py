"""Packing of documents into training sequences, ordered by content along a Hilbert curve.

Each document's token counts are mapped to a point in a low-dimensional cube by a hashed random projection. Documents
are range-partitioned and sorted by that point's Hilbert index, concatenated and split into sequences. As a result, a
sequence tends to contain similar documents, and only the final sequence can be shorter than the target length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    mix64,
    lengths_to_offsets,
    ragged_indices,
)
from dnsferry.llm.batches import lean_batches
from dnsferry.llm.blocks import iter_text_blocks
from dnsferry.llm.bpe import BLOCK_BYTES, BytePairCodec
from dnsferry.llm.corpus import get_num_partitions, select_utf8_texts
from dnsferry.llm.features import count_features
from dnsferry.storage.workspace import Workspace

_KEY_BITS = 62
_DOCUMENTS_PER_RANGE = 1 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    workspace: Workspace,
    codec: BytePairCodec,
    length: int,
    end_id: int,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and pack them into sequences of `length` tokens.

    Documents are split into pieces at sequence boundaries. Returns one row per piece,
    (doc_id, start, length, doc_tokens, sequence_id, offset, ids): `start` is its position in the document, `offset`
    its position in the sequence, and `ids` its tokens as little-endian unsigned 32-bit integers.

    An empty or null text yields only `end_id`. Ties on the Hilbert index are broken by doc_id, so the result is
    independent of partitioning. Malformed rows are handled according to the package-level rules.
    """
    if length < 1 or not 0 <= end_id < 1 << 32 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"length must be positive, end_id fit 32 bits, and dimensions lie between 2 and {_KEY_BITS}"
        )
    id_dtype = np.min_scalar_type(max(codec.size - 1, end_id))

    @lean_batches
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches, BLOCK_BYTES):
            ids, offsets = codec.encode(block)
            keys = hilbert_keys(
                _project_to_grid(ids, offsets, codec.size, dimensions),
                _KEY_BITS // dimensions,
            )
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "curve_key": keys,
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_column(ids, offsets),
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **columns})

    @lean_batches
    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, id_dtype, length) for batch in batches
        )

    encoded = select_utf8_texts(docs).mapInArrow(
        encode_batches, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    encoded, num_docs = workspace.save_counted(encoded, "tokens")
    token_offsets = _compute_token_offsets(encoded.drop("ids"), num_docs, workspace)
    return (
        encoded.select("doc_id", "ids")
        .join(token_offsets, "doc_id")
        .mapInArrow(split_into_pieces, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded sequences (sequence_id, doc_ids, lengths, ids), keeping the `ids` encoding."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `cells`, whose coordinates are `bits` bits wide.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps at each level, interleave
    the bits of the axes, and decode the result as a Gray code.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1) == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_grid(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int, dimensions: int
) -> np.ndarray:
    """Map each text to the grid by a hashed random projection of its unit vector of square-root token frequencies."""
    doc_lengths = np.diff(offsets)
    vectors = count_features(np.repeat(np.arange(len(doc_lengths)), doc_lengths), ids)
    weights = np.sqrt(vectors.values / doc_lengths[vectors.text])
    hashes = mix64(np.arange(1, vocab_size + 1))
    grid_size = 1 << _KEY_BITS // dimensions
    signs = [(hashes >> axis & 1) * 2.0 - 1 for axis in range(dimensions)]
    points = np.array(
        [
            np.bincount(
                vectors.text, weights * sign[vectors.features], len(doc_lengths)
            )
            for sign in signs
        ]
    )
    # Projections of a unit vector are roughly standard normal, so tanh spreads them almost uniformly along each axis.
    return np.minimum((np.tanh(0.85 * points) + 1) * (grid_size / 2), grid_size - 1)


def _compute_token_offsets(
    doc_lengths: DataFrame, num_docs: int, workspace: Workspace
) -> DataFrame:
    """Return (doc_id, place), where `place` is the document's global token offset.

    Only the per-partition totals are shuffled to a single task.
    """
    num_partitions = get_num_partitions(
        doc_lengths.sparkSession, num_docs, _DOCUMENTS_PER_RANGE
    )
    partitioned = doc_lengths.repartitionByRange(
        num_partitions, "curve_key", "doc_id"
    ).withColumn("range", F.spark_partition_id())
    partitioned = workspace.save(partitioned, "ranges")

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    base_offsets = totals.select(
        "range",
        F.zeroifnull(F.sum("tokens").over(preceding.orderBy("range"))).alias("base"),
    )
    local_offset = F.zeroifnull(
        F.sum("doc_tokens").over(
            preceding.partitionBy("range").orderBy("curve_key", "doc_id")
        )
    )
    return partitioned.join(base_offsets, "range").select(
        "doc_id", (F.col("base") + local_offset).alias("place")
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, id_dtype: np.dtype, length: int
) -> pa.RecordBatch:
    data, offsets = flatten_binary_column(batch["ids"])
    doc_offset = batch["place"].to_numpy()
    doc_tokens = np.diff(offsets) // id_dtype.itemsize
    doc_idx, piece_idx = ragged_indices(
        (doc_offset + doc_tokens - 1) // length - doc_offset // length + 1
    )
    doc_offset = doc_offset[doc_idx]
    doc_tokens = doc_tokens[doc_idx]
    sequence_id = doc_offset // length + piece_idx
    start = np.maximum(doc_offset, sequence_id * length)
    end = np.minimum(doc_offset + doc_tokens, (sequence_id + 1) * length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start - doc_offset,
            "length": end - start,
            "doc_tokens": doc_tokens,
            "sequence_id": sequence_id,
            "offset": start % length,
            "ids": to_binary_column(
                data.view(id_dtype).astype("<u4"), lengths_to_offsets(end - start)
            ),
        }
    )
