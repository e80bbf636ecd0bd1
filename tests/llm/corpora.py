"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.definitions import get_sql_definition
from tests.support import collect_sorted_rows

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "és", "ñor", "vi", "Da", "schü")
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "count",
    "word",
    "bits",
    "spans",
    "score",
    "digest",
    "id",
    "label",
    "sender",
    "n_shingles",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    "nul\0byte",
    "😀 中文 é",
    "x" * 3000,
    "ab " * 700,
)


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_random_words(rng: Random, text: str, edit_count: int) -> str:
    """Return the text with up to `edit_count` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by shuffled IDs that include negative values, small values and values beyond 32 bits."""
    texts = list(texts)
    ids = [
        number if number % 3 else number << 33 for number in range(-5, len(texts) - 5)
    ]
    Random(0).shuffle(ids)
    return dict(zip(ids, texts))


def create_corpus_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a DataFrame of the texts, adding duplicate rows, a null ID and columns that clash with internal names."""
    rows = list(texts.items())
    rows += [*rows[:3], (rows[0][0], None), (None, rows[-1][1])] if rows else []
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit(None if name == "count" else name).cast("string")
        for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def components(
    nodes: Iterable[Any], edges: Iterable[tuple[Any, Any]]
) -> dict[Any, Any]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    expected = connection.sql(get_sql_definition(name))
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall())
