"""Tests for temporary workspaces, ledgers and versioned tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from dnsferry.storage.files import Folder, OwnedFolder
from dnsferry.storage.ledger import Ledger
from dnsferry.storage.standing import VersionedTable, list_superseded_versions
from dnsferry.storage.workspace import Workspace, get_checkpoint_dir
from tests.support import collect_sorted_rows


def test_workspace_is_created_in_checkpoint_dir_and_deleted_on_exit(spark):
    with Workspace(spark) as workspace:
        saved_df, row_count = workspace.save_counted(spark.range(5), "numbers")
        assert (row_count, saved_df.count()) == (5, 5)
        workspace_dir = Path(urlparse(workspace.root).path)
        assert workspace_dir.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
    assert not workspace_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_discard_rejects_paths_outside_root(workspace, tmp_path):
    for path in (
        str(tmp_path),
        workspace.root,
        workspace.path("../elsewhere"),
        f"{workspace.root}-other",
    ):
        with pytest.raises(ValueError, match="outside"):
            workspace.discard([path])


def test_glob_characters_in_folder_name_are_treated_literally(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "odd [1] {a,b}"))
    folder.write_text("inner/note", "grüezi")
    assert folder.glob("*/n*") == ["inner/note"]
    assert folder.read_text("inner/note") == "grüezi"


def test_ledger_entries_cannot_be_overwritten(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.names() == []
    ledger.record("monday", {"rows": 3})
    with pytest.raises(FileExistsError):
        ledger.record("monday", {"rows": 4})
    assert "monday" in ledger
    assert ledger.facts("monday") == {"rows": 3}


def test_failed_update_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.update(spark.range(2), step=1)
    with pytest.raises(Exception, match="stopped"):
        table.update(
            spark.range(9).select(F.raise_error("stopped").cast("bigint").alias("id")),
            step=2,
        )
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(0,), (1,)],
        {"step": 1},
    )


def test_superseded_versions_are_listed_unless_discarded(spark, tmp_path):
    table_without_cleanup = VersionedTable(
        spark, str(tmp_path / "keeping"), "id bigint"
    )
    table_with_cleanup = VersionedTable(
        spark,
        str(tmp_path / "tidy"),
        "id bigint",
        OwnedFolder(spark, str(tmp_path)).discard,
    )
    for table in (table_without_cleanup, table_with_cleanup):
        table.update(spark.range(1))
        table.update(table.read().union(spark.range(5, 6)))
        assert collect_sorted_rows(table.read()) == [(0,), (5,)]
    assert [
        len(list_superseded_versions(spark, str(tmp_path / name)))
        for name in ("keeping", "tidy")
    ] == [1, 0]
