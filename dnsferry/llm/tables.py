"""Access to a corpus stored as Parquet tables in a folder, and the settings shared by its queries and pipeline."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.bpe import BytePairCodec
from dnsferry.llm.corpus import ScratchWorkspace
from dnsferry.llm.packing import pack_documents
from dnsferry.llm.quality import QualityClassifier


class HoldoutSplit(NamedTuple):
    """A train/holdout split by the CRC-32 of the document id, for evaluating a model on unseen documents."""

    parts: int
    held_out_part: int

    def is_held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.parts == self.held_out_part
        )


QUALITY_FOLD = HoldoutSplit(parts=4, held_out_part=2)
MIN_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0


class CorpusTables:
    """Gives `tables["documents"]` for `FOLDER/documents.parquet`, and likewise the other two tables.

    They are documents (doc_id, text), labels (doc_id, quality, toxic) and embeddings (vec_id, embedding). The
    tokenizer is read from `tokenizer_folder`, by default the one that the environment variable TOKENIZER_DIR names.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer_folder: str | None = None
    ):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._tokenizer_folder = tokenizer_folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")

    @cached_property
    def workspace(self) -> ScratchWorkspace:
        """Scratch storage that keeps results until the application ends."""
        return ScratchWorkspace(self._spark)

    @cached_property
    def codec(self) -> BytePairCodec:
        return BytePairCodec(
            Path(self._tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        )

    def training_labels(self, label_column: str, split: HoldoutSplit) -> DataFrame:
        return (
            self["labels"]
            .filter(~split.is_held_out())
            .select("doc_id", F.col(label_column).alias("label"))
        )

    def quality_classifier(self) -> QualityClassifier:
        return QualityClassifier.fit(
            self["documents"], self.training_labels("quality", QUALITY_FOLD)
        )

    def packed(self, docs: DataFrame) -> DataFrame:
        """Return the segments from `pack_documents`, each with a checksum of its token ids."""
        segments = pack_documents(
            docs, self.workspace, self.codec, SEQUENCE_LENGTH, END_OF_DOCUMENT
        )
        checksum = F.crc32("ids").alias("ids_crc32")
        return segments.select(
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
