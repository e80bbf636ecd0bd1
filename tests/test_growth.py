"""Scalability tests checking that shuffle, broadcast and per-task sizes stay proportional to the input."""

from __future__ import annotations

import io
import math
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.graphs import similarity
from dnsferry.learning import related
from dnsferry.learning.tokens import TokenClassifier
from dnsferry.operators import skew
from dnsferry.reports import adoption, quality
from tests.support import make_dataframe, lookup, collect_sorted_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def executed_plan(result: DataFrame) -> str:
    result.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def most_rows(result: DataFrame, exchange: str = "Shuffle") -> float:
    """Execute `result` and return the row count of its largest exchange of the given type (shuffle or broadcast)."""
    row_counts = re.findall(
        rf"{exchange}QueryStage .*rowCount=([\d.E+]+)", executed_plan(result)
    )
    return max(map(float, row_counts), default=0)


def test_related_domains_avoid_join_fanout_on_popular_domains(
    spark, workspace, monkeypatch
):
    captured_dfs, original_save = [], workspace.save
    monkeypatch.setattr(
        workspace,
        "save",
        lambda df, purpose: captured_dfs.append(df) or original_save(df, purpose),
    )
    clients_df = spark.range(6000).selectExpr("id AS origin_id", "id AS sitting")
    domain_pair_sql = "array(sitting % 30, (sitting + 1 + sitting div 30 % 29) % 30)"
    visits_df = clients_df.withColumn(
        "base_domain", F.expr(f"explode(cast({domain_pair_sql} AS array<string>))")
    )
    with settings(spark, NO_BROADCAST):
        captured_dfs.append(related.find_related_domains(visits_df, workspace))
        assert 0 < max(map(most_rows, captured_dfs)) <= visits_df.count()


@pytest.mark.parametrize("crowd", [1, 4, 100])
def test_related_domains_match_brute_force_for_any_skew_threshold(
    spark, workspace, monkeypatch, crowd
):
    monkeypatch.setattr(related, "_CROWD", crowd)
    rng = Random(1)
    rows = []
    origins_by_pair = defaultdict(set)
    marginal_counts = Counter()
    for session_id in range(150):
        origin, service = rng.randrange(25), rng.randrange(8)
        domains = [
            f"{service}-{i}.test" for i in rng.sample(range(8), rng.randint(1, 7))
        ]
        rows += [(origin, session_id, domain) for domain in domains]
        for domain_a, domain_b in permutations(domains, 2):
            origins_by_pair[domain_a, domain_b].add(origin)
            marginal_counts[domain_a] += 1
    expected = []
    for (domain_a, domain_b), origins in sorted(origins_by_pair.items()):
        lift = (
            len(origins)
            * marginal_counts.total()
            / (marginal_counts[domain_a] * marginal_counts[domain_b])
        )
        if (
            len(origins) > 1
            and lift > 1
            and 2 * len(origins) * (math.log(lift) - 1 + 1 / lift) >= 9
        ):
            expected.append((domain_a, domain_b, len(origins)))

    visits_df = spark.createDataFrame(
        rows, "origin_id long, sitting long, base_domain string"
    )
    related_df = related.find_related_domains(
        visits_df, workspace, places=8, min_evidence=9
    )
    assert 0 < len(expected) < len(origins_by_pair)
    assert (
        collect_sorted_rows(related_df, "base_domain", "related_domain", "origins")
        == expected
    )


def test_classifier_does_not_shuffle_individual_votes(spark, tmp_path):
    labels_df = spark.range(201).selectExpr("id AS item", "id % 40 AS label")
    tokens_df = labels_df.selectExpr(
        "item", "explode(split('a b c d e f g h i', ' ')) AS token"
    )
    model = TokenClassifier(spark, str(tmp_path / "model"))
    model.fit(labels_df, tokens_df)
    with settings(spark, NO_BROADCAST):
        predictions_df = model.predict(labels_df.select("item"), tokens_df)
        assert 0 < most_rows(predictions_df) <= tokens_df.count() + labels_df.count()
    assert collect_sorted_rows(predictions_df) == [(item, 0) for item in range(201)]


def test_partition_count_scales_with_entry_count(spark):
    assert (
        skew.repartition_by_entry_count(
            spark.range(9), 500_000_000, "id"
        ).rdd.getNumPartitions()
        == 1000
    )


def test_signatures_are_not_shuffled_with_each_band_and_host(
    spark, workspace, monkeypatch
):
    captured_dfs, original_save = [], workspace.save
    monkeypatch.setattr(
        workspace,
        "save",
        lambda df, purpose: captured_dfs.append(df) or original_save(df, purpose),
    )
    rows = [
        lookup(f"h{host}.f{origin // 2}.test", origin)
        for origin in range(40)
        for host in range(30 + origin % 2)
    ]
    with settings(spark, NO_BROADCAST):
        pairs_df = similarity.find_similar_origins(
            make_dataframe(spark, "dns_logs", rows), workspace
        )
        plans = "".join(map(executed_plan, captured_dfs))
    assert collect_sorted_rows(pairs_df) == [
        (origin, origin + 1, 30, 30 / 31) for origin in range(0, 40, 2)
    ]
    assert set(
        re.findall(r"ShuffleQueryStage .*sizeInBytes=[\d.]+ ([KMG]iB)", plans)
    ) == {"KiB"}


def test_batch_duplicate_detection_uses_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ENTRIES_PER_TASK", 2, raising=False)
    logs_df = make_dataframe(
        spark, "dns_logs", [lookup(origin_id=origin % 100) for origin in range(262)]
    )
    quality_df = quality.compute_batch_quality(
        logs_df, make_dataframe(spark, "dns_log_lines", [])
    )
    assert re.search(r"hashpartitioning\(ts#.*, 131\)", executed_plan(quality_df))
    assert collect_sorted_rows(quality_df, "row_count", "repeated_rows") == [(262, 162)]


def test_client_counts_per_domain_use_bounded_partition_size(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(skew, "_ENTRIES_PER_TASK", 2, raising=False)
    captured_dfs, original_save = [], workspace.save
    monkeypatch.setattr(
        workspace,
        "save",
        lambda df, purpose: captured_dfs.append(df) or original_save(df, purpose),
    )
    rows = [
        lookup(host, origin)
        for origin in range(40)
        for host in ("a.b.c.test", "d.c.test", "e..test", "test")
    ]
    ranked_df = adoption.rank_by_popularity(
        make_dataframe(spark, "dns_logs", rows), workspace
    )
    expected_names = [
        ".test",
        "a.b.c.test",
        "b.c.test",
        "c.test",
        "d.c.test",
        "e..test",
        "test",
    ]
    assert collect_sorted_rows(ranked_df, "name", "clients") == [
        (name, 40) for name in expected_names
    ]
    assert set(
        re.findall(
            r"hashpartitioning\(origin_id#.*, (\d+)\)", executed_plan(captured_dfs[0])
        )
    ) == {"80"}


def test_unmatched_origins_query_does_not_broadcast_identity_exports(spark):
    logs_df = make_dataframe(
        spark, "dns_logs", [lookup(origin_id=origin) for origin in (1, 2, 2, 3, None)]
    )
    current_export_df, next_export_df = (
        spark.createDataFrame([(origin,) for origin in export], "origin_id string")
        for export in (["01", "1", "4", None], [" 2", "2", "5", "x"])
    )
    unmatched_df = quality.find_origins_without_identity(
        logs_df, current_export_df, next_export_df
    )
    assert most_rows(unmatched_df, "Broadcast") == 0
    assert collect_sorted_rows(
        unmatched_df, "origin_id", "lookups", "in_next_export"
    ) == [(2, 2, True), (3, 1, False)]
