"""Tests for model accuracy on held-out data, model persistence and edge-case inputs."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsferry.learning import forecast, queries, related, spelling, unusual
from dnsferry.learning.tokens import TokenClassifier, is_held_out
from dnsferry.operators.names import with_hosts
from dnsferry.sources.tables import Tables
from tests.support import (
    timestamp_at,
    make_dataframe,
    lookup,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_tables, sample_tables) -> str:
    return awkward_tables if request.param == "awkward" else sample_tables


def assert_beats_majority_baseline(
    rows, true_labels: dict, margin: float, min_held_out: int
) -> None:
    unseen = {
        key: label
        for key, label in true_labels.items()
        if label is None or zlib.crc32(str(key).encode()) % 5 == 0
    }
    train_labels = {label for key, label in true_labels.items() if key not in unseen}
    assert sorted(unseen) == [key for key, _, _ in rows]
    assert all(
        label == unseen[key] and predicted in train_labels
        for key, label, predicted in rows
    )

    held_out = [(label, predicted) for _, label, predicted in rows if label is not None]
    if len(held_out) >= min_held_out:
        [(_, majority_count)] = Counter(label for label, _ in held_out).most_common(1)
        assert sum(
            label == predicted for label, predicted in held_out
        ) >= majority_count + margin * len(held_out)


def test_domain_category_classifier_beats_majority_baseline(spark, folder):
    sql = """
        SELECT base_domain, min(list_min(categories)) FROM ${described_lookups} WHERE base_domain NOT NULL GROUP BY ALL
    """
    rows = collect_sorted_rows(queries.learn_domain_categories(spark, folder))
    assert_beats_majority_baseline(
        rows, dict(run_sql(folder, sql)), margin=0.15, min_held_out=200
    )


def test_origin_type_classifier_beats_majority_baseline(spark, folder):
    sql = """
        SELECT number, min(origin_type_id)
        FROM (SELECT origin_id AS number FROM dns_logs WHERE origin_id NOT NULL GROUP BY ALL HAVING count(*) >= 20)
        LEFT JOIN (SELECT origin_type_id, ${origin_number} AS number FROM identities) USING (number) GROUP BY number
    """
    rows = collect_sorted_rows(queries.learn_origin_types(spark, folder))
    assert_beats_majority_baseline(
        rows, dict(run_sql(folder, sql)), margin=0.1, min_held_out=60
    )


def test_saved_classifier_predicts_new_items_and_falls_back_to_prior(spark, tmp_path):
    def create_df(**columns):
        return spark.createDataFrame(pa.table(columns))

    labels = create_df(item=[1, 2, 3], label=["printer", "laptop", "laptop"])
    path = str(tmp_path / "model")
    TokenClassifier(spark, path).fit(
        labels, create_df(item=[1, 2, 3], token=["ink", "web", "web"]), caution=1
    )
    predictions = TokenClassifier(spark, path).predict(
        create_df(item=[7, 8, 9]), create_df(item=[7, 8], token=["ink", "new"])
    )
    assert collect_sorted_rows(predictions) == [
        (7, "printer"),
        (8, "laptop"),
        (9, "laptop"),
    ]


def test_threat_name_model_meets_auc_threshold(spark, folder):
    sql = """
        SELECT base_domain, bool_or(threat) FROM ${described_lookups}
        WHERE base_domain NOT NULL AND handling IS DISTINCT FROM 'nxdomain' GROUP BY base_domain
        HAVING epoch(min(batch_hour)) - (SELECT epoch(min(batch_hour)) FROM dns_logs) >= 72 * 3600
    """
    rows = collect_sorted_rows(queries.learn_threat_names(spark, folder))
    assert [row[:2] for row in rows] == sorted(run_sql(folder, sql))
    assert all(0 <= score <= 1 for _, _, score in rows)

    threat_scores, benign_scores = (
        np.array([score for _, is_threat, score in rows if is_threat == label])
        for label in (True, False)
    )
    if min(len(threat_scores), len(benign_scores)) >= 30:
        assert (1 + np.sign(threat_scores[:, None] - benign_scores).mean()) / 2 >= 0.85


def test_saved_threat_model_scores_unseen_domains(spark, tmp_path):
    rng = Random(2)
    dga_domains = [
        "".join(rng.choices("qxzkw0123456789", k=12)) + ".test" for _ in range(40)
    ]
    benign_domains = [
        "".join(rng.choices(["ma", "lo", "ni", "ter", "su"], k=4)) + ".test"
        for _ in range(40)
    ]
    examples = pa.table(
        {
            "base_domain": dga_domains + benign_domains,
            "is_threat": [True] * 40 + [False] * 40,
        }
    )
    spelling.ThreatNameModel(spark, str(tmp_path)).fit(spark.createDataFrame(examples))

    unseen_df = spark.createDataFrame(
        pa.table({"base_domain": ["7kq9zx31w0.test", "sunilo.test", "😀\n"]})
    )
    scores = dict(
        collect_sorted_rows(
            spelling.ThreatNameModel(spark, str(tmp_path)).score(unseen_df)
        )
    )
    assert scores["sunilo.test"] < 0.5 < scores["7kq9zx31w0.test"]
    with pytest.raises(FileExistsError):
        spelling.ThreatNameModel(spark, str(tmp_path)).fit(
            spark.createDataFrame(examples[:1])
        )


def best_clustering_cost(
    points: np.ndarray, num_clusters: int = 4, num_restarts: int = 40
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_hourly_activity_clustering_is_near_optimal(spark, folder):
    sql = """
        SELECT origin_id, list(hour(make_timestamp(epoch_us(ts)))) FROM dns_logs
        WHERE origin_id NOT NULL AND ts NOT NULL GROUP BY origin_id HAVING count(*) >= 20 ORDER BY origin_id
    """
    hours_by_origin = dict(run_sql(folder, sql))
    points = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_origin.values()
        ]
    )
    origins, lookup_counts, clusters, distances = zip(
        *collect_sorted_rows(queries.cluster_origin_rhythms(spark, folder))
    )
    assert list(zip(origins, lookup_counts)) == [
        (origin, len(hours)) for origin, hours in hours_by_origin.items()
    ]

    centroids = {
        cluster: points[np.array(clusters) == cluster].mean(axis=0)
        for cluster in set(clusters)
    }
    assigned_centroids = np.array([centroids[cluster] for cluster in clusters])
    assert distances == pytest.approx(
        ((points - assigned_centroids) ** 2).sum(axis=1), abs=1e-9
    )
    if len(points) >= 100:
        min_distances = (
            ((points[:, None] - np.array(list(centroids.values()))) ** 2)
            .sum(axis=2)
            .min(axis=1)
        )
        assert set(clusters) == {0, 1, 2, 3}
        assert np.mean(np.array(distances) <= min_distances + 1e-9) >= 0.95
        assert sum(distances) <= 1.1 * best_clustering_cost(points)


def test_hourly_activity_clustering_with_fewer_profiles_than_clusters(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        dns_logs=[lookup(origin_id=origin) for origin in (1, 2) for _ in range(20)],
    )
    assert collect_sorted_rows(queries.cluster_origin_rhythms(spark, folder)) == [
        (1, 20, 0, 0.0),
        (2, 20, 0, 0.0),
    ]


def test_forecast_beats_mean_baseline(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    sql = """
        SELECT tenant_id, count(*) FILTER (delivery_day < '2024-03-13'), count(*) FILTER (delivery_day = '2024-03-13')
        FROM ${tenant_lookups} GROUP BY tenant_id HAVING min(delivery_day) < '2024-03-13'
    """
    totals = {
        tenant: (history_count, target_count)
        for tenant, history_count, target_count in run_sql(folder, sql)
    }
    rows = collect_sorted_rows(queries.forecast_tenant_volume(spark, folder))
    expected_keys = [
        (tenant, timestamp_at(days=6, hours=hour))
        for tenant in sorted(totals)
        for hour in range(24)
    ]
    assert [row[:2] for row in rows] == expected_keys
    assert sum(actual for _, _, actual, _ in rows) == sum(
        target_count for _, target_count in totals.values()
    )
    total_abs_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert total_abs_error <= 0.85 * sum(
        abs(actual - totals[tenant][0] / (6 * 24)) for tenant, _, actual, _ in rows
    )


def test_forecast_ignores_weekends_outliers_and_target_day(spark):
    days = [date(2024, 3, 7) + timedelta(days=offset) for offset in range(7)]
    volume = {
        "tenant_id": ["steady"] * 7 + ["weekend", "new"],
        "day": [*days, days[2], days[6]],
        "hour": [0] * 9,
    }
    volume["lookups"] = [40, 9000, 1, 1, 40, 40, 777, 5, 5]
    rows = collect_sorted_rows(
        forecast.forecast_day(spark.createDataFrame(pa.table(volume)), days, days[-1])
    )

    assert Counter(tenant for tenant, *_ in rows) == {"steady": 24, "weekend": 24}
    nonzero_forecasts = [
        (start.hour, actual, predicted)
        for _, start, actual, predicted in rows
        if predicted
    ]
    assert nonzero_forecasts == [(0, 777, 20), (1, 0, 10), (23, 0, 10)]


def test_nxdomain_spike_outranks_high_volume_server_and_global_traffic_spike(
    spark, workspace
):
    rng = Random(4)
    infected_origin = 7
    server_origin = 1
    rows = [lookup(None, None), lookup(None, 99, ts=None)]
    for day in range(5):
        for origin in range(1, 13):
            baseline_count = (
                300 if origin == server_origin else rng.randint(8, 12)
            ) * (4 if day == 3 else 1)
            rows += [
                lookup(
                    f"site{rng.randrange(6)}.test", origin, ts=timestamp_at(days=day)
                )
                for _ in range(baseline_count)
            ]
    rows += [
        lookup(
            "gone.test", infected_origin, handling="nxdomain", ts=timestamp_at(days=4)
        )
        for _ in range(30)
    ]
    identities = make_dataframe(
        spark,
        "identities",
        [("10", str(origin), "pc", "9") for origin in [*range(1, 13), 7, 7]],
    )
    scored_df = unusual.score_origin_anomalies(
        unusual.aggregate_daily_signals(make_dataframe(spark, "dns_logs", rows)),
        identities,
        workspace,
    )

    top, runner_up = scored_df.orderBy(F.desc("score")).take(2)
    assert (top.day, top.place, top.origin_id, top.main_signal) == (
        date(2024, 3, 11),
        1,
        infected_origin,
        "nxdomain_lookups",
    )
    assert top.score > 1.5 * runner_up.score
    assert scored_df.count() == 5 * 12 + 1
    ranked = collect_sorted_rows(scored_df, "day", "score", "place")
    for day, score, rank in ranked:
        assert rank == 1 + sum(
            other_day == day and other_score > score
            for other_day, other_score, _ in ranked
        )


def test_related_domains_recover_synthetic_services_despite_popular_domain(
    spark, workspace
):
    rng = Random(6)
    services = [[f"app{i}.test", f"cdn{i}.test", f"login{i}.test"] for i in range(15)]
    rows = [lookup(None), lookup("a.test", None), lookup("a.test", ts=None)]
    for visit in range(600):
        domains = rng.sample(rng.choice(services), rng.choice([2, 3]))
        domains += ["search.test", f"noise{rng.randrange(300)}.test"]
        rng.shuffle(domains)
        origin = rng.randrange(40)
        for step, domain in enumerate(domains):
            rows.append(
                lookup(
                    f"www.{domain}.",
                    origin,
                    ts=timestamp_at(seconds=97 * visit + 0.3 * step),
                )
            )
    related_df = related.find_related_domains(
        related.sittings(make_dataframe(spark, "dns_logs", rows)), workspace, places=2
    )

    actual_pairs = set(collect_sorted_rows(related_df, "base_domain", "related_domain"))
    assert actual_pairs >= {
        (domain, other)
        for service in services
        for domain in service
        for other in service
        if domain != other
    }
    assert not any(
        "noise" in domain or domain == "search.test"
        for (domain,) in collect_sorted_rows(related_df, "related_domain")
    )


def test_domains_are_related_regardless_of_distance_within_session(spark, tmp_path):
    rng, rows = Random(8), []
    for origin in range(150):
        noise_domains = [f"noise{rng.randrange(5000)}.test" for _ in range(12)]
        domains = [f"app{origin % 10}.test", *noise_domains, f"cdn{origin % 10}.test"]
        rows += [
            lookup(domain, origin, ts=timestamp_at(seconds=step))
            for step, domain in enumerate(domains)
        ]
    related_df = queries.learn_related_domains(
        spark, write_tables(tmp_path, dns_logs=rows)
    )
    pairs = [(f"app{i}.test", f"cdn{i}.test") for i in range(10)]
    assert collect_sorted_rows(related_df, "base_domain", "related_domain") == [
        *pairs,
        *(pair[::-1] for pair in pairs),
    ]


def test_rare_domains_can_be_related_to_much_more_popular_domain(spark, workspace):
    sessions = spark.range(40_000).selectExpr("id AS origin_id", "id AS sitting")
    popular_domain_expr = "if(sitting < 10000, 'popular.test', 'other.test')"
    rare_domain_expr = (
        "if(sitting < 400, 'rare' || sitting % 20, 'noise' || sitting) || '.test'"
    )
    visits = sessions.withColumn(
        "base_domain",
        F.expr(f"explode(array({popular_domain_expr}, {rare_domain_expr}))"),
    )

    rare_domains = sorted(f"rare{i}.test" for i in range(20))
    expected = [("popular.test", domain, 20) for domain in rare_domains[:5]] + [
        (domain, "popular.test", 20) for domain in rare_domains
    ]
    assert (
        collect_sorted_rows(
            related.find_related_domains(visits, workspace),
            "base_domain",
            "related_domain",
            "origins",
        )
        == expected
    )


def test_identical_scanner_sessions_produce_no_related_domains(spark, workspace):
    scanner_sessions = spark.range(60_000).selectExpr(
        "id % 2 AS origin_id", "id % 2 AS sitting", "id div 2 AS base_domain"
    )
    assert related.find_related_domains(scanner_sessions, workspace).isEmpty()


def test_models_use_full_history(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(70)]
    assert len(forecast.get_comparable_days(days, date(2024, 3, 11))) == 50

    rows = [lookup(), *[lookup(ts=timestamp_at(days=100))] * 20]
    scores = collect_sorted_rows(
        queries.score_unusual_origins(spark, write_tables(tmp_path, dns_logs=rows)),
        "day",
        "own_score",
    )
    assert scores[0][1] is None
    assert scores[1][1] > 4


def test_many_weak_tokens_outweigh_class_prior(spark, tmp_path):
    labels = spark.range(300).selectExpr(
        "id AS item", "if(id < 100, 'rare', 'common') AS label"
    )
    tokens = spark.range(300).selectExpr("id AS item", "string(id) AS token")
    model = TokenClassifier(spark, str(tmp_path / "model"))
    model.fit(labels, tokens, caution=20)
    unlabeled_tokens = spark.range(100).selectExpr("-1L AS item", "string(id) AS token")
    assert collect_sorted_rows(
        model.predict(unlabeled_tokens.select("item").distinct(), unlabeled_tokens)
    ) == [(-1, "rare")]


def test_related_domains_cooccur_in_held_out_origins(spark, sample_root, workspace):
    logs = Tables(spark, str(sample_root / "sf0.1"))["dns_logs"]
    held_out = is_held_out(F.col("origin_id"))
    related_df = related.find_related_domains(
        related.sittings(logs.filter(~held_out)), workspace
    )
    origins_by_domain = defaultdict(set)
    for domain, origin in collect_sorted_rows(
        with_hosts(logs.filter(held_out)).select("base_domain", "origin_id").distinct()
    ):
        origins_by_domain[domain].add(origin)

    pairs = [
        (origins_by_domain[left], origins_by_domain[right])
        for left, right in collect_sorted_rows(
            related_df, "base_domain", "related_domain"
        )
    ]
    chance_overlap = sum(len(left) * len(right) for left, right in pairs) / len(
        set().union(*origins_by_domain.values())
    )
    assert len(pairs) >= 50
    assert sum(len(left & right) for left, right in pairs) >= 3 * chance_overlap
