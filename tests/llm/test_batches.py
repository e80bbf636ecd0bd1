from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dnsferry.llm.batches import BATCH_BYTES, lean_batches, lean_group
from dnsferry.llm.blocks import to_text_block, iter_text_blocks
from dnsferry.llm.corpus import select_texts
from tests.llm.corpora import generate_text


def test_arrow_input_batch_size_is_bounded(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs = spark.range(3000, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit("word " * 800).alias("text")
    )
    batch_sizes = [
        row.size
        for row in select_texts(docs).mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(batch_sizes) > 12_000_000
    assert max(batch_sizes) < 1_200_000


def test_output_batches_are_bounded_and_preserve_all_rows():
    large_table = pa.table({"number": np.arange(1_000_000)})
    for table in (large_table, large_table.slice(0, 0)):
        mapped = list(lean_batches(iter)(table.to_batches()))
        for batches in (
            mapped,
            lean_group(pa.Table.combine_chunks)(table).to_batches(),
        ):
            assert pa.Table.from_batches(batches, table.schema) == table
            assert all(batch.nbytes <= BATCH_BYTES for batch in batches)


def test_small_batches_are_combined_into_full_blocks():
    texts = [f"{index:096}" for index in range(100)]
    blocks = list(
        iter_text_blocks((pa.record_batch({"text": [text]}) for text in texts), 2500)
    )
    assert [text for rows, _ in blocks for text in rows["text"].to_pylist()] == texts
    assert [len(block.data) for _, block in blocks] == [2400] * 4


def test_encoding_large_block_has_bounded_peak_memory(codec, tokenizer):
    rng = Random(1)
    texts = [*(generate_text(rng, 600) for _ in range(8)), "", "it's é  <|endoftext|> "]
    block = to_text_block(pa.array(texts * 130))
    tracemalloc.start()
    try:
        ids, offsets = codec.encode(block)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected * 130
    assert peak_bytes < 8 * len(block.data)
