"""Test that executed query plans scale: skew handling, join strategies, pushdown and pruning."""

import inspect
import re
from collections import Counter

import pytest

from eventlens.catalogue import QUERIES, plain_sql
from eventlens.operators import funnel
from eventlens.plans.snapshot import rebuild_snapshot, get_snapshot_tables
from eventlens.session import session_settings
from eventlens.streaming.carts import PURCHASE_WINDOW, find_abandoned_carts
from tests.support import SKEWED_ROW_COUNT, FULL_SHUFFLE_SETTINGS, assert_matches_sql

READ_ONLY_QUERIES = [
    n for n in QUERIES if "output_dir" not in inspect.signature(QUERIES[n]).parameters
]


def get_plan_nodes(plan):
    """Yield the executed physical operators, including those in query stages and subqueries."""
    yield plan
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from get_plan_nodes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from get_plan_nodes(plan.plan())
    for subplans in (plan.children(), plan.subqueries()):
        for index in range(subplans.size()):
            yield from get_plan_nodes(subplans.apply(index))


@pytest.fixture
def run_recorded(spark, monkeypatch):
    """Run a query and return the plan nodes of its result and every eager checkpoint or collect."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def wrap_action(action):
        return lambda df: recorded_dfs.append(df) or action(df)

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, wrap_action(getattr(df_class, name)))

    def run(build_query) -> list:
        recorded_dfs.clear()
        build_query().collect()
        return [
            n
            for df in recorded_dfs
            for n in get_plan_nodes(df._jdf.queryExecution().executedPlan())
        ]

    return run


def find_table_scans(nodes, table: str) -> list:
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [
        scan
        for scan in scans
        if table in scan.relation().location().rootPaths().toString()
    ]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_skewed_partitions_and_slow_operators(
    spark, busy_account, run_recorded, name
):
    with session_settings(spark, FULL_SHUFFLE_SETTINGS):
        nodes = run_recorded(lambda: QUERIES[name](spark, busy_account))
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert not slow_operators & {node.nodeName() for node in nodes}

    # Each random timestamp of the hot key takes several bytes, so a shuffle partition holding all
    # of its rows would exceed one byte per row.
    map_stats = (
        node.mapStats() for node in nodes if node.nodeName() == "ShuffleQueryStage"
    )
    sizes = [
        max(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    ]
    assert max(sizes, default=0) < SKEWED_ROW_COUNT


@pytest.mark.parametrize(
    "operator",
    [
        funnel.funnel_overall,
        lambda df: find_abandoned_carts(df, df.filter("user_id > 7"), PURCHASE_WINDOW),
    ],
)
def test_raw_event_joins_use_skew_join_for_hot_key_within_one_hour(
    spark, run_recorded, operator
):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 1000 = 999, id, 7) AS user_id",
        "if(id % 4 = 1, 'view_product', 'add_to_cart') AS event_name",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id / 100) AS event_time",
        "1 AS product_id",
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, FULL_SHUFFLE_SETTINGS | skew_settings):
        nodes = run_recorded(lambda: operator(skewed_df))
    assert "SortMergeJoin(skew=true)" in {node.nodeName() for node in nodes}


@pytest.mark.parametrize(
    "name, passes, columns",
    [
        ("funnel_overall", 2, {"event_name"}),
        ("retention_weekly", 1, set()),
        ("retention_observed", 1, set()),
        ("rfm_top", 1, {"event_name", "revenue_cents"}),
        ("revenue_concentration", 1, {"event_name", "revenue_cents"}),
        ("power_user_curve", 2, set()),
        ("power_user_trend", 1, set()),
        ("session_funnel", 1, {"event_name", "revenue_cents"}),
        ("wpau_daily", 1, {"event_name"}),
        ("wpau_by_person", 1, {"event_name"}),
        ("wpau_decomposition", 2, {"event_name"}),
        ("north_star_revenue_correlation", 1, {"event_name", "revenue_cents"}),
        ("cluster_names", 2, {"event_name", "revenue_cents"}),
    ],
)
def test_event_scans_are_minimal_and_column_pruned(
    spark, datasets, run_recorded, name, passes, columns
):
    scans = find_table_scans(
        run_recorded(lambda: QUERIES[name](spark, datasets["odd"])), "shop_events"
    )
    assert len(scans) == passes
    columns_read = {
        column for scan in scans for column in scan.requiredSchema().fieldNames()
    }
    assert columns_read == {"user_id", "event_time", *columns}
    for scan in scans:
        assert re.search(
            r"IsNotNull\(user_id\)", scan.metadata().apply("PushedFilters")
        )


@pytest.mark.parametrize(
    "name, table, time",
    [
        ("wpau_decomposition", "shop_events", "event_time"),
        ("north_star_tree", "shop_events", "event_time"),
        ("gaming_signals", "shop_events", "event_time"),
        ("funnel_overall", "shop_events", "event_time"),
        ("experiment_cuped", "shop_events", "event_time"),
        ("experiment_sequential_test", "shop_events", "event_time"),
        ("guardrail_scorecard", "payments", "paid_at"),
        ("guardrail_scorecard", "survey_answers", "answered_at"),
    ],
)
def test_time_filters_are_pushed_down_to_raw_scans(
    spark, datasets, run_recorded, name, table, time
):
    scans = find_table_scans(
        run_recorded(lambda: QUERIES[name](spark, datasets["odd"])), table
    )
    pushed_filters = [scan.metadata().apply("PushedFilters") for scan in scans]
    unbounded = [
        filters
        for filters in pushed_filters
        if f"GreaterThanOrEqual({time}," not in filters
    ]
    assert len(unbounded) <= 1 and len(unbounded) < len(pushed_filters)


@pytest.fixture(scope="module")
def snapshot_dir(spark, datasets, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("snapshot"))
    rebuild_snapshot(spark, datasets["sf0.01"], output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name, dates_read",
    [
        ("power_user_curve", {"user_id": 29, "event_time": 29 + 1}),
        ("wpau_decomposition", {"user_id": 14, "event_name": 14}),
        ("retention_weekly", {"user_id": "all"}),
    ],
)
def test_snapshot_queries_prune_partitions_and_columns(
    spark, datasets, snapshot_dir, run_recorded, name, dates_read
):
    partitions_read = Counter()
    for scan in find_table_scans(
        run_recorded(lambda: QUERIES[name](spark, snapshot_dir)), "events"
    ):
        for column in scan.requiredSchema().fieldNames():
            partitions_read[column] += scan.metrics().apply("numPartitions").value()
    n_partitions = len(get_snapshot_tables(spark, snapshot_dir)["events"].partitions())
    assert {
        column: "all" if n == n_partitions else n
        for column, n in partitions_read.items()
    } == dates_read
    assert_matches_sql(
        QUERIES[name](spark, snapshot_dir), datasets["sf0.01"], plain_sql(name)
    )
