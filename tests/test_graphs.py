"""Tests comparing graph jobs with brute-force reference implementations on worst-case topologies."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsferry.graphs import similarity
from dnsferry.graphs.campaigns import detect_campaigns
from dnsferry.graphs.components import connected_components
from dnsferry.graphs.origins import build_hierarchy
from dnsferry.graphs.queries import approx_similar_origins
from tests.support import make_dataframe, lookup, collect_sorted_rows, run_sql


def components_by_brute_force(edges) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def campaigns_by_brute_force(victims: dict[str, set]) -> list[tuple]:
    edges = [
        (a, b)
        for a in victims
        for b in victims
        if a == b or len(victims[a] & victims[b]) >= 2
    ]
    return components_by_brute_force(edges)


def test_connected_components_on_long_chain_star_and_random_edges(spark, workspace):
    rng = Random(7)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        *((rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    assert collect_sorted_rows(
        connected_components(edges_df, workspace)
    ) == components_by_brute_force(edges)


def test_hierarchy_avoids_pair_explosion_for_record_with_many_origins(spark, workspace):
    devices = [(f"device{i}", 36) for i in range(20_000)]
    subnets = [(f"subnet{i}", 24) for i in range(20_000)]
    origin_lists = [devices + subnets, [devices[7], subnets[9]], [devices[8]]]
    records_df = make_dataframe(
        spark,
        "origin_records",
        [
            {"record_id": i, "origins": origins}
            for i, origins in enumerate(origin_lists)
        ],
    )
    parents_df = build_hierarchy(records_df, workspace).filter("descendants > 0")
    assert collect_sorted_rows(parents_df, "origin_id", "descendants") == [
        ("subnet0", 19_999),
        ("subnet9", 1),
    ]


def test_hierarchy_avoids_pair_explosion_for_records_sharing_many_origins(
    spark, workspace
):
    shared_origins = [
        (f"{prefix}{i}", origin_type)
        for prefix, origin_type in (("device", 36), ("subnet", 24))
        for i in range(20_000)
    ]
    origin_lists = [shared_origins, shared_origins[::-1]]
    records_df = make_dataframe(
        spark,
        "origin_records",
        [
            {"record_id": i, "origins": origins}
            for i, origins in enumerate(origin_lists)
        ],
    )
    parents_df = build_hierarchy(records_df, workspace).filter("descendants > 0")
    assert collect_sorted_rows(parents_df, "origin_id", "descendants") == [
        ("subnet0", 20_000)
    ]


@pytest.mark.parametrize(("domains", "origins"), [(150, 70), (60, 260)])
def test_campaigns_match_brute_force_with_high_degree_origin_and_domain(
    spark, workspace, domains, origins
):
    rng = Random(domains)
    hits = {(rng.randrange(domains), rng.randrange(origins)) for _ in range(200)}
    hits |= {(domain, 0) for domain in range(0, domains, 2)} | {
        (0, origin) for origin in range(0, origins, 4)
    }
    victims = defaultdict(set)
    for domain, origin in hits:
        victims[str(domain)].add(origin)

    logs_df = make_dataframe(
        spark,
        "dns_logs",
        [lookup(str(domain), origin, handling="botnet") for domain, origin in hits],
    )
    actual = collect_sorted_rows(
        detect_campaigns(logs_df, workspace),
        "base_domain",
        "campaign",
        "campaign_domains",
    )
    assert actual == campaigns_by_brute_force(victims)
    assert 2 < len({campaign for _, campaign, _ in actual}) < len(actual)


def test_campaigns_match_brute_force_on_random_graphs(spark, workspace):
    rng, rows, expected = Random(1), [], []
    for graph_id in range(600):
        num_domains, num_origins, victims = (
            rng.randint(2, 25),
            rng.randint(2, 120),
            defaultdict(set),
        )
        for _ in range(rng.randint(2, int(num_domains * num_origins**0.5) + 3)):
            domain = (
                f"{graph_id}-{int(num_domains * rng.random() ** rng.choice([1, 2]))}"
            )
            victims[domain].add(
                1000 * graph_id
                + int(num_origins * rng.random() ** rng.choice([1, 1, 3]))
            )
        rows += [
            lookup(domain, origin, handling="phish")
            for domain in victims
            for origin in victims[domain]
        ]
        expected += campaigns_by_brute_force(victims)
    campaigns_df = detect_campaigns(make_dataframe(spark, "dns_logs", rows), workspace)
    assert collect_sorted_rows(
        campaigns_df, "base_domain", "campaign", "campaign_domains"
    ) == sorted(expected)


def test_detects_campaign_edges_when_most_victims_are_unshared(spark, workspace):
    victims = {
        "a": {1, 50, 51},
        "b": {2, 50, 51},
        "c": {3, 4, 52},
        "d": {4, 52},
        "e": {5, 53},
        "f": {6, 53},
    }
    hits = [(domain, origin) for domain in victims for origin in victims[domain]]
    hits += [
        (domain, ord(domain) * 100 + offset)
        for domain in victims
        for offset in range(60)
    ]
    hits += [
        (f"other{origin}-{i}", origin)
        for origin in range(1, 7)
        for i in range(10 - origin)
    ]
    logs_df = make_dataframe(
        spark,
        "dns_logs",
        [lookup(domain, origin, handling="phish") for domain, origin in hits],
    )
    campaign_by_domain = dict(
        collect_sorted_rows(
            detect_campaigns(logs_df, workspace), "base_domain", "campaign"
        )
    )
    assert [campaign_by_domain[domain] for domain in victims] == [
        "a",
        "a",
        "c",
        "c",
        "e",
        "f",
    ]


def test_groups_dense_botnets_without_enumerating_domain_pairs(spark, workspace):
    """Separate two botnets that share one machine. Each has 600 machines and 1,500 domains: over 300 million pairs."""
    machine_id = F.col("id") % 1200
    domain_index = F.floor(F.col("id") / 1200)
    hits_df = spark.range(1200 * 1500).filter(F.xxhash64("id") > 0)
    domain = F.concat_ws("-", machine_id % 2, domain_index).alias("qname")
    logs_df = hits_df.select(
        domain,
        F.greatest(machine_id, F.lit(1)).alias("origin_id"),
        F.lit("botnet").alias("handling"),
    )
    campaigns_df = detect_campaigns(logs_df, workspace).drop("base_domain").distinct()
    assert collect_sorted_rows(campaigns_df) == [("0-0", 1500, 600), ("1-0", 1500, 600)]


def assert_finds_similar_pairs(pairs_df, hosts: dict[int, set]) -> None:
    eligible_origins = sorted(
        origin for origin, origin_hosts in hosts.items() if len(origin_hosts) >= 10
    )
    overlaps = (
        (a, b, len(hosts[a] & hosts[b]), len(hosts[a] | hosts[b]))
        for a, b in combinations(eligible_origins, 2)
    )
    expected_pairs = {
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if 5 * shared >= 3 * union
    }
    actual_pairs = collect_sorted_rows(pairs_df)

    assert len(actual_pairs) == len(set(actual_pairs))
    assert (
        {pair for pair in expected_pairs if pair[3] == 1}
        <= set(actual_pairs)
        <= expected_pairs
    )
    assert len(actual_pairs) >= 0.9 * len(expected_pairs) > 0


def test_finds_similar_origins_in_sample_data(spark, sample_tables):
    sql = """
        SELECT origin_id, list(host) FROM ${described_lookups} WHERE origin_id NOT NULL AND host NOT NULL GROUP BY ALL
    """
    hosts = {
        origin: set(origin_hosts)
        for origin, origin_hosts in run_sql(sample_tables, sql)
    }
    assert_finds_similar_pairs(approx_similar_origins(spark, sample_tables), hosts)


def test_splitting_skewed_buckets_and_identical_origin_groups_preserves_pairs(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(similarity, "_CLONES_PER_TASK", 4)
    rng = Random(11)
    popular_hosts = [f"popular{i}.test" for i in range(16)]
    hosts = {
        origin: {*rng.sample(popular_hosts, 12), f"own{origin}.test"}
        for origin in range(60)
    }
    hosts |= dict.fromkeys(range(100, 115), hosts[0]) | dict.fromkeys(
        (200, 201), set(popular_hosts[:9])
    )
    invalid_rows = [lookup(None, 1), lookup(".", 1), lookup("popular0.test", None)]
    valid_rows = [
        lookup(host.upper(), origin) for origin in hosts for host in hosts[origin]
    ]
    logs_df = make_dataframe(spark, "dns_logs", valid_rows + invalid_rows)

    split_pairs_df = similarity.find_similar_origins(logs_df, workspace)
    assert_finds_similar_pairs(split_pairs_df, hosts)
    monkeypatch.setattr(
        similarity, "_rarest_hosts", lambda hosts_df: hosts_df.drop("size")
    )
    assert collect_sorted_rows(split_pairs_df) == collect_sorted_rows(
        similarity.find_similar_origins(logs_df, workspace)
    )
