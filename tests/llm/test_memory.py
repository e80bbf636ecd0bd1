"""Tests for executor memory overhead outside the JVM heap: Python workers and read buffers."""

from __future__ import annotations

import re
from random import Random

import pytest

import corpus_pipeline
from dnsferry.llm.corpus import ScratchWorkspace, documents
from tests.llm.corpora import replace_random_words, generate_text

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def max_python_steps_per_task(plan: str) -> int:
    """Return the maximum number of Python operators chained without an exchange in ``explain()`` output."""
    ancestors, max_steps = [(-1, 0)], 0
    for indent, node in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan, re.MULTILINE
    ):
        ancestors = [entry for entry in ancestors if entry[0] < len(indent)]
        steps = 0 if "Exchange" in node else ancestors[-1][1] + ("Arrow" in node)
        ancestors.append((len(indent), steps))
        max_steps = max(max_steps, steps)
    return max_steps


def test_pipeline_uses_at_most_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    rng = Random(8)
    original_save = ScratchWorkspace.save
    step_counts = set()
    # These texts are synthetic test data.
    texts = [
        text := generate_text(rng, 200),
        text,
        replace_random_words(rng, text, 1),
        text[:400] + generate_text(rng, 200),
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def spy_save(scratch, df, purpose):
        df.explain()
        step_counts.add((max_python_steps_per_task(capsys.readouterr().out), purpose))
        return original_save(scratch, df, purpose)

    monkeypatch.setattr(ScratchWorkspace, "save", spy_save)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0, 3}
    assert max(step_counts)[0] == 1, max(step_counts)


@pytest.mark.parametrize(("chosen", "expected"), [(None, "false"), ("true", "true")])
def test_vectored_reads_are_disabled_unless_enabled_in_session_conf(
    spark, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set(VECTORED_READS, chosen)
    documents(session.range(1).selectExpr("id AS doc_id", "'word' AS text"))
    assert session.conf.get(VECTORED_READS, None) == expected
