"""Scratch space on shared storage, where intermediate tables survive the loss of any executor."""

from __future__ import annotations

import tempfile
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.session import is_local, observe_metrics
from dnsferry.storage.files import OwnedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class Workspace(OwnedFolder):
    """A temporary directory under the checkpoint directory, removed when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/dnsferry-{uuid4().hex}")
        self._numbers = count()
        self.remove_at_exit()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def new_path(self, prefix: str) -> str:
        """Return a new, unique path in the workspace."""
        return self.path(f"{prefix}-{next(self._numbers)}")

    def save(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialise a DataFrame and read it back, truncating its lineage and giving it a known size."""
        return save_table(df, self.new_path(prefix))

    def save_counted(self, df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
        """Materialise a DataFrame with `save` and count its rows in the same pass."""
        df, observation = observe_metrics(df, rows=F.count("*"))
        return self.save(df, prefix), observation.get["rows"]


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
