"""Compare distributed operators with naive single-machine implementations on random data."""

import random
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, ntile

from eventlens.operators.identity import identity_resolution
from eventlens.operators.ranking import with_ntiles
from eventlens.operators.rolling import interval_distinct_count, rolling_distinct_count
from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import session_settings
from eventlens.sources.tables import create_literal_df
from tests.support import assert_same_rows, parse_time, rows, table, users

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)
# Spread small inputs across many tasks and Arrow batches to simulate large inputs.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def day(offset: int) -> date:
    return date(2024, 12, 20) + timedelta(days=offset)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.integers(-2, 2) | st.integers(-(2**62), 2**62), max_size=60
    ),
    st.sampled_from([1, 5, 10]),
)
def test_ntiles_match_builtin_ntile(spark, values, num_tiles):
    df = create_literal_df(
        spark, zip(range(99, -99, -3), values), "user_id bigint, value bigint"
    )
    sort_keys = {"up": col("value"), "down": -col("value")}
    ntile_cols = {
        key: ntile(num_tiles).over(Window.orderBy(sort_keys[key], "user_id"))
        for key in sort_keys
    }
    expected = rows(df.dropna().withColumns(ntile_cols))
    expected += [(*row, None, None) for row in rows(df) if row[1] is None]
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        assert_same_rows(with_ntiles(df, sort_keys, num_tiles).collect(), expected)


def test_ntiles_handle_ties_spanning_many_partitions(spark):
    df = spark.range(20_003).selectExpr(
        "xxhash64(id) AS user_id", "int(id % 50 = 0) AS value"
    )
    expected_df = df.withColumn(
        "tile", ntile(10).over(Window.orderBy("value", "user_id"))
    )
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        assert_same_rows(
            rows(with_ntiles(df, {"tile": col("value")}, 10)), rows(expected_df)
        )


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 25)), st.booleans(), max_size=40
    ),
    st.sampled_from([1, 7, 30]),
)
def test_rolling_distinct_count_matches_brute_force(spark, activity, days):
    records = [(user, day(n), flagged) for (user, n), flagged in activity.items()]
    df = create_literal_df(
        spark, records, "user_id bigint, event_date date, flag boolean"
    )
    actual = rolling_distinct_count(
        df, {"everyone": lit(True), "flagged": col("flag")}, days
    )

    def count_users(end):
        in_window = [
            (user, flagged)
            for (user, n), flagged in activity.items()
            if end - days < n <= end
        ]
        return len({user for user, _ in in_window}), len(
            {user for user, flag in in_window if flag}
        )

    assert_same_rows(
        actual.collect(), [(day(n), *count_users(n)) for n in {n for _, n in activity}]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 20), st.integers(1, 9), st.booleans()
        )
    )
)
def test_interval_distinct_count_matches_brute_force(spark, intervals):
    df = create_literal_df(
        spark,
        [
            (user, day(start), day(start + length), flag)
            for user, start, length, flag in intervals
        ],
        "user_id bigint, first_date date, end_date date, flag boolean",
    )
    actual = interval_distinct_count(df, {"flagged": col("flag")}, reported=lit(True))
    expected = [
        (
            day(n),
            len(
                {
                    user
                    for user, start, length, flag in intervals
                    if flag and 0 <= n - start < length
                }
            ),
        )
        for n in {interval[1] for interval in intervals}
    ]
    assert_same_rows(actual.collect(), expected)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-100_000, 100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    filtered_df = bloom_prefilter(
        df, keys_df.union(keys_df).selectExpr("int(key) AS key"), ["key"]
    )
    assert keys_df.subtract(filtered_df).isEmpty()
    assert keys_df.count() <= filtered_df.count() < keys_df.count() + 100


@pytest.mark.parametrize("shuffled_ids", [False, True])
def test_identity_resolution_matches_connected_components(
    spark, monkeypatch, shuffled_ids
):
    monkeypatch.setattr("eventlens.operators.components.EDGES_PER_BATCH", 16)
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(400)]
    star = [(700, n) for n in range(500, 1000)]
    cycle = [(1000 + n, 1000 + (n + 1) % 50) for n in range(50)]
    random_edges = [
        (rng.randrange(1100, 1500), rng.randrange(1100, 1500)) for _ in range(250)
    ]
    ids = [rng.randrange(-(2**63), 2**63) if shuffled_ids else n for n in range(1500)]
    edges = [
        (ids[a], ids[b])
        for a, b in chain + star + cycle + random_edges + random_edges[:9]
    ]

    components = {user: {user} for user in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    links_df = table(
        spark,
        "account_links",
        [(*e, parse_time("01-01")) for e in [*edges, (ids[450], None)]],
    )
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        actual = identity_resolution(
            links_df, users(spark, *((user,) for user in ids))
        ).collect()
    assert_same_rows(
        actual,
        [(user, min(members), len(members)) for user, members in components.items()],
    )
