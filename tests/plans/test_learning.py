"""Evaluate models on held-out data against a simple baseline."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.definitions import load_sql_definition
from footfall.functions.times import DAY, HOUR
from footfall.plans.learning import forecast, next_page, outliers, queries, routes
from footfall.plans.learning.bots import classify_bot_hosts, evaluate_classifier
from footfall.plans.learning.clusters import cluster_hosts_by_behaviour
from footfall.sources.tables import archived_requests, read_table
from tests.support import (
    timestamp_at,
    fetch_rows,
    make_df,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def scored_hosts(spark, sample_dir):
    return queries.bot_host_classifier(spark, sample_dir)


def test_classifier_ranks_held_out_bots_above_humans(scored_hosts):
    rows = scored_hosts.collect()
    bot_scores, human_scores = (
        np.array(
            [
                row.bot_score
                for row in rows
                if row.split == "test" and row.label == label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert min(len(bot_scores), len(human_scores)) >= 15 and auc >= 0.85
    assert evaluate_classifier(scored_hosts).area_under_roc == pytest.approx(
        auc, abs=0.01
    )
    assert all(
        0 <= r.bot_score <= 1 and r.predicted_bot == (r.bot_score >= 0.5) for r in rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, scored_hosts):
    flipped_label = F.expr("if(label_id % 5 = 0, NOT is_bot, is_bot)")
    labels_df = read_table(spark, sample_dir, "host_labels").withColumn(
        "is_bot", flipped_label
    )
    rescored_df = classify_bot_hosts(archived_requests(spark, sample_dir), labels_df)
    assert collect_sorted_rows(rescored_df, "ip", "bot_score") == collect_sorted_rows(
        scored_hosts, "ip", "bot_score"
    )


def test_classifier_uses_latest_non_null_label_per_host(spark):
    labels = [
        (9, "changed", False, timestamp_at(0)),
        (1, "changed", True, timestamp_at(1)),
        (2, "changed", None, timestamp_at(2)),
        (4, "tied", True, timestamp_at(0)),
        (5, "tied", False, timestamp_at(0)),
        (6, "undecided", None, timestamp_at(0)),
        (7, "without requests", False, timestamp_at(0)),
    ]
    requests_df = make_requests_df(
        spark, [make_request(None, ip=ip) for _, ip, *_ in labels[:-1]]
    )
    scored_df = classify_bot_hosts(requests_df, table(spark, "host_labels", labels))
    assert collect_sorted_rows(scored_df, "ip", "label", "split") == [
        ("changed", True, "train"),
        ("tied", False, "test"),
        ("undecided", None, "unlabelled"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    rows = queries.host_behaviour_clusters(
        spark, request.getfixturevalue(tables)
    ).collect()
    features = np.array([(np.log10(row.requests), *row[2:5]) for row in rows])
    cluster_ids = np.array([row.cluster for row in rows])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    cluster_residuals = features - centroids[cluster_ids]
    global_residuals = features - features.mean(axis=0)
    assert (cluster_residuals**2).sum() <= 0.3 * (global_residuals**2).sum()


def test_clustering_handles_fewer_distinct_feature_vectors_than_clusters(spark):
    post_request = make_request(
        None, status=404, ip="c", method="POST", referrer="http://a.example/"
    )
    rows = [
        make_request(ip="a"),
        make_request(ip="b"),
        make_request(ip="c", referrer=""),
        post_request,
    ]
    a, b, c = collect_sorted_rows(
        cluster_hosts_by_behaviour(make_requests_df(spark, rows))
    )
    assert a[1:] == b[1:] and c[:5] == ("c", 2, 0.5, 0.5, 0.5) and a[5] != c[5]


def test_forecast_outperforms_historical_mean_baseline(spark, large_sample_dir):
    train_count_sql = f"SELECT count(*) FROM request_archive WHERE timestamp < '{queries.HELD_OUT_FROM}'"
    [(train_count,)] = fetch_rows(run_sql(train_count_sql, large_sample_dir))
    _, actual, predicted = zip(
        *collect_sorted_rows(queries.hourly_traffic_forecast(spark, large_sample_dir))
    )
    mae = np.abs(np.subtract(actual, predicted)).mean()
    assert len(actual) == 168 and min(predicted) >= 0
    assert mae <= 0.7 * np.abs(np.subtract(actual, train_count / (28 * 24))).mean()


def test_forecast_ignores_past_spikes_and_future_data(spark):
    daily_volumes = enumerate([4, 4, 4, 4, 4, 3, 3] * 2, start=-14)
    baseline_rows = [
        make_request(day * DAY + 9 * HOUR)
        for day, volume in daily_volumes
        for _ in range(volume)
    ]
    rows = (
        baseline_rows
        + [make_request(-3 * DAY)] * 50
        + [make_request(HOUR)] * 30
        + [make_request(None)]
    )
    forecast_df = forecast.forecast_hourly_traffic(
        make_requests_df(spark, rows), date(2026, 3, 2)
    )
    assert collect_sorted_rows(forecast_df.filter("forecast > 0 OR actual > 0")) == [
        (timestamp_at(HOUR), 30, 0.0),
        *(
            (timestamp_at(day * DAY + 9 * HOUR), 0, 4.0 if day < 5 else 3.0)
            for day in range(7)
        ),
    ]


def test_next_page_hit_rate_is_at_least_twice_popularity_baseline(spark, sample_dir):
    page_views_sql = load_sql_definition("ordered_page_views")
    transitions_sql = f"SELECT timestamp, previous_path, path FROM ({page_views_sql}) WHERE previous_path <> path"
    transitions = fetch_rows(run_sql(transitions_sql, sample_dir))
    train = [
        transition[1:]
        for transition in transitions
        if transition[0] < queries.HELD_OUT_FROM
    ]
    test = [
        transition[1:]
        for transition in transitions
        if transition[0] >= queries.HELD_OUT_FROM
    ]

    rows = queries.next_page_prediction(spark, sample_dir).collect()
    assert {row.from_path: row.train_moves for row in rows} == Counter(
        from_path for from_path, _ in train
    )
    top_paths = [
        path for path, _ in Counter(to_path for _, to_path in train).most_common(3)
    ]
    baseline_hits = 0
    for row in rows:
        targets = [to_path for from_path, to_path in test if from_path == row.from_path]
        assert 1 <= len(set(row.predicted) - {row.from_path}) == len(row.predicted) <= 3
        assert (row.test_moves, row.hits) == (
            len(targets),
            sum(map(targets.count, row.predicted)),
        )
        baseline_hits += sum(map(targets.count, top_paths))
    assert sum(row.hits for row in rows) >= 2 * baseline_hits > 0


def test_held_out_transitions_do_not_leak_into_predictions(spark):
    train = [
        ("/a", "/b", timestamp_at(0)),
        ("/c", "/a", timestamp_at(0)),
        ("/c", "/a", timestamp_at(0)),
        ("/c", "/d", timestamp_at(0)),
    ]
    test = [("/a", "/z", timestamp_at(1))] * 9 + [
        ("/a", "/d", timestamp_at(1)),
        ("/z", "/a", timestamp_at(1)),
    ]
    transitions_df = make_df(
        spark, "from_path string, to_path string, timestamp timestamp", train + test
    )
    assert collect_sorted_rows(
        next_page.predict_next_pages(transitions_df, test_from=timestamp_at(1))
    ) == [
        ("/a", ["/b", "/d"], 1, 10, 1),
        ("/c", ["/a", "/d", "/b"], 3, 0, 0),
    ]


def test_injected_anomalous_visits_rank_highest(spark):
    rng = Random(0)
    rows = [
        make_request(
            step * rng.randint(20, 40), "/page", ip=f"usual {host}", size=1000 + step
        )
        for host in range(300)
        for step in range(rng.randint(3, 8))
    ]
    rows += [
        make_request(second, f"/{second}", 404, ip="scanner") for second in range(200)
    ]
    rows += [
        make_request(9 * n, "/login", 401, ip="guesser", method="POST")
        for n in range(30)
    ]
    rows += [make_request(30 * n, "/page", ip="leech", size=10**10) for n in range(5)]
    rows += [make_request(None, ip="undated", size=None)]
    ranked_rows = outliers.rank_anomalous_visits(
        make_requests_df(spark, rows), k=3
    ).collect()
    assert {row.ip for row in ranked_rows} == {"scanner", "guesser", "leech"}
    assert [row.reason for row in ranked_rows if row.ip == "leech"] == [
        "bytes_per_request"
    ]


def test_every_visit_gets_a_finite_score(spark, awkward_dir):
    scores = collect_sorted_rows(
        outliers.score_visits(archived_requests(spark, awkward_dir)), "score"
    )
    assert len(scores) == len(
        fetch_rows(run_sql(load_sql_definition("visit_sessions"), awkward_dir))
    )
    assert np.isfinite(scores).all()


def test_template_mining_recovers_known_routes(spark):
    rng = Random(0)
    value_generators = {
        "{name}": lambda: "".join(rng.choices("ghijklmnop", k=8)),
        "{number}": lambda: str(rng.randrange(10**6)),
        "{key}": lambda: f"0{rng.getrandbits(80):x}",
        "{date}": lambda: f"2025-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
        "{year}": lambda: str(rng.randint(2020, 2025)),
        "{month}": lambda: f"{rng.randint(1, 12):02d}",
    }
    expected_templates = (
        "/ /login /cart /about /help /search /{name} /items/{number} /images/{number}.jpg "
        "/users/{name}/posts /users/{name}/likes /api/2/jobs/{key} /api/2/carts/{key} "
        "/blog/{year}/{month}/{name}.html /reports/{date}/"
    ).split()

    def render_template(template: str) -> str:
        for placeholder, generate_value in value_generators.items():
            template = template.replace(placeholder, generate_value())
        return template

    rows = [
        make_request(None, render_template(template) + "?x=1")
        for template in expected_templates
        for _ in range(40)
    ]
    templates_df = routes.url_template_mining(
        make_requests_df(spark, [*rows, make_request(0, "")])
    )
    assert collect_sorted_rows(templates_df, "template", "requests") == [
        (route, 40) for route in sorted(expected_templates)
    ]


def test_template_mining_does_not_truncate_deep_paths(spark):
    deep_prefix = "/loop" * 500
    templates_df = routes.url_template_mining(
        make_requests_df(
            spark, [make_request(0, f"{deep_prefix}/{number}") for number in range(5)]
        )
    )
    assert collect_sorted_rows(templates_df, "template", "paths") == [
        (deep_prefix + "/{number}", 5)
    ]


def test_every_logged_path_maps_to_exactly_one_template(spark, sample_dir):
    requests_sql = load_sql_definition("logged_requests")
    totals_sql = (
        f"SELECT count(DISTINCT path), count(*) FROM ({requests_sql}) WHERE path <> ''"
    )
    templates, path_counts, request_counts, _ = zip(
        *collect_sorted_rows(queries.url_template_mining(spark, sample_dir))
    )
    assert [(sum(path_counts), sum(request_counts))] == fetch_rows(
        run_sql(totals_sql, sample_dir)
    )
    assert len(set(templates)) == len(templates) < sum(path_counts) / 10
    assert {"/login", "/products/{number}"} <= set(templates)


def test_static_routes_are_preserved_under_skewed_traffic(spark):
    static_paths = ["/about", "/help", "/privacy", "/terms"]
    low_traffic_df = make_df(
        spark, "url string, status int", [(path, 200) for path in static_paths] * 100
    )
    high_traffic_df = spark.range(300_000).selectExpr(
        "concat('/products/', id % 500) AS url", "200 AS status"
    )
    templates = collect_sorted_rows(
        routes.url_template_mining(low_traffic_df.union(high_traffic_df)), "template"
    )
    assert templates == sorted(zip([*static_paths, "/products/{number}"]))


def test_anomaly_ranking_includes_all_visits_by_default(spark):
    rows = [
        make_request(30 * step, ip=f"usual {host}")
        for host in range(2000)
        for step in range(3)
    ]
    rows += [
        make_request(n, f"/{n}", 404, ip=f"scan {host}")
        for host in range(150)
        for n in range(20)
    ]
    ranked_rows = collect_sorted_rows(
        outliers.rank_anomalous_visits(make_requests_df(spark, rows)), "rank", "ip"
    )
    assert [rank for rank, _ in ranked_rows] == list(range(1, 2151))
    assert all(ip.startswith("scan") for _, ip in ranked_rows[:150])


def test_held_out_metrics_are_printed(spark, awkward_dir, capsys):
    queries.bot_host_classifier(spark, awkward_dir)
    queries.hourly_traffic_forecast(spark, awkward_dir)
    stdout = capsys.readouterr().out
    assert (
        "area_under_roc=" in stdout
        and "Mean absolute error on the held-out week: " in stdout
    )
