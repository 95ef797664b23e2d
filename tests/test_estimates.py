"""Compare approximate and exact results, including audiences that exceed sketch capacity."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from tests.building import make_df
from tests.comparing import query_duckdb, collect_sorted_rows
from viewtally.operators.similarity import find_similar_audiences
from viewtally.operators.sketches import heavy_hitters
from viewtally.plans import estimates


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact, rel_tol, scale=None):
    return abs(estimate - exact) <= max(2, rel_tol * (scale or exact))


def test_active_viewers(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT d.day, coalesce(sum(n) FILTER (v.day = d.day), 0),
            count(DISTINCT user_id) FILTER (v.day = d.day),
            count(DISTINCT user_id) FILTER (v.day > d.day - 7), count(DISTINCT user_id)
        FROM days AS d
        LEFT JOIN (SELECT day, user_id, count(*) AS n FROM views GROUP BY ALL) AS v
            ON v.day <= d.day
        WHERE d.day < DATE '2017-09-07' GROUP BY d.day""",
    )
    estimated = collect_sorted_rows(estimates.approx_active_viewers(spark, data_dir))
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            close(a, b, 0.05) and bool(a) == bool(b)
            for a, b in zip(actual[2:], expected[2:])
        )


def test_tag_reach(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT tag, tag_value, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS period FROM tagged)
        WHERE tag IN ('title', 'category', 'channel_id', 'device') AND tag_value IS NOT NULL
        GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(estimates.approx_tag_reach(spark, data_dir))
    pairs = list(zip(estimated, sorted(exact), strict=True))
    assert all(
        actual[:4] == expected[:4] and close(actual[4], expected[4], 0.15)
        for actual, expected in pairs
    )
    assert sum(
        close(actual[4], expected[4], 0.05) for actual, expected in pairs
    ) >= 0.99 * len(pairs)


def test_channel_hibernation(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT week_end + shift, channel_id,
            count(DISTINCT user_id) FILTER (shift = 7) AS before,
            count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (shift = 0),
            count(DISTINCT user_id)
        FROM (SELECT *, unnest([0, 7]) AS shift FROM views WHERE channel_id IS NOT NULL)
        WHERE week_end + shift <= DATE '2017-09-01' GROUP BY ALL HAVING before > 0""",
    )
    estimated = collect_sorted_rows(
        estimates.approx_channel_hibernation(spark, data_dir)
    )
    for (*key, previous_users, lapsed, share), expected in zip(
        estimated, sorted(exact), strict=True
    ):
        assert tuple(key) == expected[:2]
        assert close(previous_users, expected[2], 0.05, expected[4])
        assert close(lapsed, expected[3], 0.05, expected[4])
        assert 0 <= lapsed <= previous_users and share == lapsed / previous_users


def test_viewtime_quantiles(spark, data_dir):
    valid_views = "views WHERE category IS NOT NULL AND duration >= 0"
    exact = dict(
        query_duckdb(
            data_dir, f"SELECT category, list(duration) FROM {valid_views} GROUP BY 1"
        )
    )
    estimated = estimates.approx_viewtime_quantiles(spark, data_dir).collect()
    assert {row.genre: row.views for row in estimated} == {
        g: len(d) for g, d in exact.items()
    }
    for genre, count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in exact[genre]
            assert (
                sum(d < value for d in exact[genre]) <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(d <= value for d in exact[genre]) >= (quantile - 0.005) * count - 1
            )


def check_heavy_hitters(estimated, exact):
    total = sum(exact.values())
    assert {name for name, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in estimated
    }
    for name, views, total_views in estimated:
        assert total_views == total
        assert exact[name] >= 0.001 * total >= abs(views - exact[name])


def test_heavy_assets(spark, data_dir):
    counts_sql = "SELECT inventory_id, count(*) FROM views WHERE inventory_id IS NOT NULL GROUP BY 1"
    estimated = estimates.approx_heavy_assets(spark, data_dir).collect()
    check_heavy_hitters(estimated, dict(query_duckdb(data_dir, counts_sql)))


def test_detects_late_and_sparse_heavy_hitters_in_high_cardinality_data(spark):
    asset_expr = "CASE WHEN id % 499 = 0 THEN 'thin' WHEN id >= 299000 THEN 'late' ELSE string(id) END"
    views = spark.range(300_000, numPartitions=5).select(
        expr(asset_expr).alias("asset")
    )
    exact = dict(views.groupBy("asset").count().collect())
    check_heavy_hitters(heavy_hitters(views, "asset", 0.002).collect(), exact)
    assert heavy_hitters(views.filter("asset = ''"), "asset", 0.002).count() == 0


def check_similar_pairs(estimated, exact):
    actual = {(a, b): similarity for a, b, similarity in estimated}
    expected = {pair for pair, similarity in exact.items() if similarity >= 0.3}
    assert len(actual) == len(estimated)
    assert len(expected & actual.keys()) >= math.floor(0.9 * len(expected)) > 0
    assert all(
        exact[pair] >= 0.2 and abs(exact[pair] - actual[pair]) <= 0.1 for pair in actual
    )


def test_similar_titles(spark, data_dir):
    pairs = query_duckdb(
        data_dir,
        """WITH audiences AS (
            SELECT *, count(*) OVER (PARTITION BY title) AS size
            FROM (SELECT DISTINCT title, user_id FROM views WHERE user_id IS NOT NULL)
            QUALIFY size >= 10
        )
        SELECT a.title, b.title, count(*) / (a.size + b.size - count(*))
        FROM audiences AS a JOIN audiences AS b USING (user_id)
        WHERE a.title < b.title GROUP BY a.title, b.title, a.size, b.size""",
    )
    estimated = estimates.approx_similar_titles(spark, data_dir).collect()
    check_similar_pairs(estimated, {(a, b): similarity for a, b, similarity in pairs})


def test_similar_titles_with_large_audiences(spark):
    size, step = 20_000, 3000
    views = spark.range(12).selectExpr(
        "chr(65 + id) AS title",
        f"explode(sequence(id * {step} + 1, id * {step} + {size})) AS user_id",
    )
    overlaps = {
        (a, b): max(size - (b - a) * step, 0) for a, b in combinations(range(12), 2)
    }
    exact = {
        (chr(65 + a), chr(65 + b)): n / (2 * size - n) for (a, b), n in overlaps.items()
    }
    check_similar_pairs(find_similar_audiences(views).collect(), exact)


def test_finds_all_pairs_among_many_identical_audiences(spark):
    audience = random.Random(0).sample(range(1000), 10)
    rows = [(f"t{title}", f"u{user}") for title in range(300) for user in audience]
    views = make_df(spark, "title string, user_id string", rows)
    assert find_similar_audiences(views, threshold=0.8).count() == 300 * 299 // 2
