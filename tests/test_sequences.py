import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from viewtally.operators.sequences import catch_ups

STARTS_SCHEMA = (
    "user_id string, title string, first_event timestamp_ntz, is_live boolean"
)
NOON = datetime(2017, 5, 1, 12)
TICK = timedelta(microseconds=1)


def brute_force(events, within_days):
    matches = {}
    for *live_key, live_at, _ in filter(lambda event: event[-1], events):
        candidates = [
            ts
            for *key, ts, is_live in events
            if key == live_key and not is_live and ts > live_at
        ]
        if candidates and min(candidates) - live_at <= timedelta(days=within_days):
            matches[(*live_key, live_at)] = min(candidates)
    return sorted(
        (*live_view, caught_up_at) for live_view, caught_up_at in matches.items()
    )


@pytest.mark.parametrize("within_days", [1, 7])
def test_catch_ups_match_brute_force_across_hours_and_ties(spark, within_days):
    rng = random.Random(0)
    cutoff = NOON + timedelta(days=within_days)
    events = [
        (
            user,
            rng.choice("ab"),
            NOON + timedelta(minutes=step * rng.randrange(40)),
            n % 3 > 0,
        )
        for user, step in [("venue", 5), ("often", 30), ("seldom", 2880)]
        for n in range(60)
    ]
    events += [("edge", title, NOON, True) for title in ("tie", "last", "late")]
    events += [("edge", "tie", NOON, False), ("edge", "last", cutoff, False)]
    events += [("edge", "late", cutoff + TICK, False)]
    result_df = catch_ups(spark.createDataFrame(events, STARTS_SCHEMA), within_days)
    assert sorted(map(tuple, result_df.collect())) == brute_force(events, within_days)


def test_hot_user_title_key_is_sorted_across_partitions(spark, set_conf, monkeypatch):
    set_conf("spark.sql.adaptive.enabled", "false")
    events_df = spark.range(20_000).selectExpr(
        "'venue' AS user_id",
        "'hit' AS title",
        f"TIMESTAMP_NTZ '{NOON}' + id * INTERVAL 20 SECONDS AS first_event",
        "id % 2 = 0 AS is_live",
    )
    # Skip the final shuffle so that matches stay in the partitions where they were sorted.
    monkeypatch.setattr(type(events_df), "distinct", lambda df: df)
    partition_counts = [
        n
        for _, n in catch_ups(events_df).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 10_000
    assert max(partition_counts) < 10_000 / 4
