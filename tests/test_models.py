"""Test model accuracy on holdout data and check for data leakage."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import make_df, generate_messy_tables, view, write_inputs
from tests.comparing import query_duckdb, assert_same_rows, collect_sorted_rows
from viewtally.models import (
    completion,
    evaluation,
    forecast,
    hibernation,
    propensity,
    segments,
)
from viewtally.models import recommendations as recommending


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_quality_metrics(spark, spec, out_dir):
    return spec.at(spark, out_dir).read().first()


def write_perturbed_inputs(data_dir, cutoff: datetime, **overrides):
    """Write the messy tables, applying ``overrides`` to every view at or after ``cutoff``."""
    tables = generate_messy_tables()
    tables["interactions"] = [
        {**row, **overrides} if (row["first_event"] or datetime.min) >= cutoff else row
        for row in tables["interactions"]
    ]
    return write_inputs(data_dir, **tables)


def test_hibernation_risk_accuracy_on_holdout_week(spark, large_dir, out_dir):
    risks_df = hibernation.hibernation_risk(spark, large_dir, out_dir)
    reference_sql = """SELECT user_id, max(day) < DATE '2017-08-24' FROM views
        WHERE user_id IS NOT NULL AND day BETWEEN DATE '2017-08-17' AND DATE '2017-08-30'
        GROUP BY user_id HAVING min(day) < DATE '2017-08-24'"""
    assert_same_rows(
        collect_sorted_rows(risks_df, "user_id", "hibernated"),
        query_duckdb(large_dir, reference_sql),
    )
    scored_pdf = risks_df.toPandas()
    auc = roc_auc(scored_pdf.risk, scored_pdf.hibernated)
    assert auc >= 0.78
    assert abs(scored_pdf.risk.mean() - scored_pdf.hibernated.mean()) <= 0.03
    metrics = read_quality_metrics(spark, hibernation.RISK_QUALITY, out_dir)
    assert metrics.roc_auc == pytest.approx(auc, abs=1e-9)


def test_hibernation_risk_ignores_holdout_week(spark, messy_dir, tmp_path):
    perturbed_dir = write_perturbed_inputs(
        tmp_path, datetime(2017, 8, 24), user_id="u1"
    )
    risks = [
        dict(
            collect_sorted_rows(
                hibernation.hibernation_risk(spark, data_dir), "user_id", "risk"
            )
        )
        for data_dir in (messy_dir, perturbed_dir)
    ]
    assert risks[0] == pytest.approx(risks[1], abs=1e-6)


def test_completion_auc_on_holdout_views(spark, large_dir, out_dir):
    scored_pdf = completion.completion_prediction(spark, large_dir, out_dir).toPandas()
    auc = roc_auc(scored_pdf.probability, scored_pdf.finished)
    assert auc >= 0.71
    metrics = read_quality_metrics(spark, completion.COMPLETION_QUALITY, out_dir)
    assert (metrics.cases, metrics.roc_auc) == (
        len(scored_pdf),
        pytest.approx(auc, abs=1e-9),
    )


def test_completion_scores_every_view_without_duration_leakage(
    spark, messy_dir, tmp_path
):
    scored_df = completion.completion_prediction(spark, messy_dir)
    reference_sql = """SELECT user_id, first_event, inventory_id, finished FROM views
        WHERE runtime IS NOT NULL AND day >= DATE '2017-08-01'"""
    assert_same_rows(
        scored_df.drop("probability").collect(), query_duckdb(messy_dir, reference_sql)
    )

    perturbed_dir = write_perturbed_inputs(tmp_path, datetime(2017, 8, 1), duration=1)
    rescored_df = completion.completion_prediction(spark, perturbed_dir)
    probabilities = [
        np.array(collect_sorted_rows(df, "probability"))
        for df in (scored_df, rescored_df)
    ]
    assert ((0 < probabilities[0]) & (probabilities[0] < 1)).all()
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)


def test_propensity_out_of_fold_auc_and_offer_list(spark, large_dir, out_dir):
    result_df = propensity.addon_propensity(spark, large_dir, out_dir)
    reference_sql = """SELECT user_id, list_contains(addons, 'SPORT')
        FROM users SEMI JOIN views USING (user_id)"""
    assert_same_rows(
        collect_sorted_rows(result_df, "user_id", "has_sport"),
        query_duckdb(large_dir, reference_sql),
    )
    scored_pdf = result_df.toPandas()
    assert roc_auc(scored_pdf.propensity, scored_pdf.has_sport) >= 0.78
    offers_df = propensity.OFFERS.at(spark, out_dir).read()
    assert collect_sorted_rows(offers_df) == collect_sorted_rows(
        result_df.where("NOT has_sport"), "user_id", "propensity"
    )


def test_propensity_is_independent_of_subscribers_own_addons(spark, tmp_path):
    scores = []
    for addons in (["SPORT"], []):
        tables = generate_messy_tables()
        other_subscribers = [
            row for row in tables["subscribers"] if row["user_id"] != "venue"
        ]
        tables["subscribers"] = [
            *other_subscribers,
            {"user_id": "venue", "additional_package": addons},
        ]
        data_dir = write_inputs(tmp_path / str(len(addons)), **tables)
        result_df = propensity.addon_propensity(spark, data_dir)
        scores.append(result_df.where("user_id = 'venue'").first().propensity)
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def check_segments(spark, data_dir, out_dir):
    """Check segment sizes and centroid distances; return the within-segment share of variance."""
    non_null_views_sql = "views WHERE user_id IS NOT NULL AND category IS NOT NULL"
    rows = query_duckdb(
        data_dir,
        f"SELECT user_id, category, count(*) FROM {non_null_views_sql} GROUP BY ALL",
    )
    counts = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0)
    shares = counts.div(counts.sum(axis=1), axis=0)

    result_pdf = segments.viewer_segments(spark, data_dir, out_dir).toPandas()
    assignments = result_pdf.set_index("user_id").sort_index()
    assert assignments.views.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.segment) <= set(range(8))
    distances = (
        (shares - shares.groupby(assignments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert assignments.distance.to_dict() == pytest.approx(
        distances.to_dict(), abs=1e-9
    )
    sizes_df = (
        segments.SEGMENT_MIXES.at(spark, out_dir).read().select("segment", "viewers")
    )
    assert dict(sizes_df.collect()) == assignments.segment.value_counts().to_dict()
    return distances.sum() / ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_segments_explain_variance_in_preferences(spark, large_dir, out_dir):
    assert check_segments(spark, large_dir, out_dir) <= 0.55


def test_segment_distances_are_exact_with_homogeneous_preferences(
    spark, messy_dir, out_dir
):
    check_segments(spark, messy_dir, out_dir)


def seen_titles(data_dir, predicate):
    not_null_filter = "user_id IS NOT NULL AND title IS NOT NULL"
    query = f"SELECT user_id, list(DISTINCT title) FROM views WHERE {not_null_filter} AND {predicate} GROUP BY 1"
    return defaultdict(
        set, {user: set(titles) for user, titles in query_duckdb(data_dir, query)}
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir, out_dir):
    train_titles = seen_titles(large_dir, "day < DATE '2017-08-01'")
    holdout_titles = seen_titles(large_dir, "day >= DATE '2017-08-01'")
    viewer_counts = pd.Series(
        [title for titles in train_titles.values() for title in titles]
    ).value_counts()
    popular_titles = [
        title for _, title in sorted(zip(-viewer_counts, viewer_counts.index))
    ]
    baseline_hits = sum(
        len(
            holdout_titles[user].intersection(
                [title for title in popular_titles if title not in titles][:10]
            )
        )
        for user, titles in train_titles.items()
    )
    recommendations = recommending.title_recommendations(
        spark, large_dir, out_dir
    ).collect()
    hits = sum(row.title in holdout_titles[row.user_id] for row in recommendations)
    assert hits > 1.1 * baseline_hits
    metrics_df = recommending.RECOMMENDATION_QUALITY.at(spark, out_dir).read()
    assert collect_sorted_rows(metrics_df, "method", "hits") == [
        ("popularity", baseline_hits),
        ("taste", hits),
    ]


def test_recommendations_are_top_ranked_unseen_titles(spark, messy_dir, tmp_path):
    train_titles = seen_titles(messy_dir, "day < DATE '2017-08-01'")
    catalog = set().union(*train_titles.values())
    full_ranking_df = recommending.title_recommendations(
        spark, messy_dir, limit=len(catalog)
    )
    unseen_pairs = [
        (user, title)
        for user, titles in train_titles.items()
        for title in catalog - titles
    ]
    assert collect_sorted_rows(full_ranking_df, "user_id", "title") == sorted(
        unseen_pairs
    )

    perturbed_dir = write_perturbed_inputs(
        tmp_path, datetime(2017, 8, 1), title="Series 9"
    )
    top_k_df = recommending.title_recommendations(spark, perturbed_dir, limit=2)
    columns = ("user_id", "rank", "score")
    assert_same_rows(
        collect_sorted_rows(top_k_df, *columns),
        collect_sorted_rows(full_ranking_df.where("rank <= 2"), *columns),
    )


def test_top_ranked_candidate_does_not_cause_partition_skew(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    requests_df = spark.range(4000).selectExpr(
        "string(id) user_id", "'all' shelf", "0 seen_titles"
    )
    ranked_titles_df = make_df(
        spark, "shelf string, rank bigint, title string", [("all", 1, "A")]
    )
    empty_history_df = make_df(spark, "user_id string, title string", [])
    candidates_df = recommending._unseen_candidates(
        requests_df, empty_history_df, ranked_titles_df, limit=1
    )
    partition_sizes = [
        row["count"]
        for row in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1400


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    counts = query_duckdb(
        large_dir, "SELECT channel_id, day, count(*) FROM views GROUP BY ALL"
    )
    daily_views = defaultdict(
        int, {(channel, day.toordinal()): n for channel, day, n in counts}
    )
    rows = forecast.channel_views_forecast(spark, large_dir).collect()
    ((num_channels,),) = query_duckdb(
        large_dir, "SELECT count(DISTINCT channel_id) FROM tracked_channels"
    )
    assert len({row[:2] for row in rows}) == len(rows) == 7 * num_channels
    error = naive_error = 0
    for channel, day, predicted, actual in rows:
        assert predicted >= 0 and actual == daily_views[channel, day.toordinal()]
        error += abs(predicted - actual)
        naive_error += abs(daily_views[channel, day.toordinal() - 7] - actual)
    assert error <= 0.85 * naive_error


def test_forecast_ignores_future_data_and_is_zero_without_history(
    spark, messy_dir, tmp_path
):
    perturbed_dir = write_perturbed_inputs(
        tmp_path, datetime(2017, 8, 31), channel_id="off"
    )
    forecast_dfs = [
        forecast.channel_views_forecast(spark, data_dir)
        for data_dir in (messy_dir, perturbed_dir)
    ]
    assert_same_rows(*(df.drop("actual_views").collect() for df in forecast_dfs))
    assert set(
        collect_sorted_rows(
            forecast_dfs[1].where("channel_id = 'off'"), "forecast_views"
        )
    ) == {(0.0,)}


def test_high_volume_multi_genre_viewer_does_not_dominate_segments(spark, tmp_path):
    rows = [
        view("venue", "2017-05-01", category=f"loop{n % 32}") for n in range(32 * 150)
    ]
    rows += [view(f"u{n}", "2017-05-01", category=f"niche{n % 7}") for n in range(700)]
    assignments = segments.viewer_segments(
        spark, write_inputs(tmp_path, interactions=rows)
    ).collect()
    assert len({row.segment for row in assignments}) == 8
    assert sum(row.distance for row in assignments) == pytest.approx(0, abs=1e-9)


def test_roc_auc_distinguishes_near_equal_scores(spark):
    scored_df = make_df(
        spark, "score double, yes boolean", [(0.5, False), (0.5 + 1e-9, True)]
    )
    assert evaluation.quality(scored_df, "score", "yes").first().roc_auc == 1
    assert (
        evaluation.quality(scored_df.where("yes"), "score", "yes").first().roc_auc
        is None
    )
