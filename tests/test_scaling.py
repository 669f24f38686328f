"""Tests for query plan properties that determine scalability on large, skewed data."""

import re

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import least, lit, spark_partition_id

from fundlens.analytics import positions
from fundlens.operators.joins import join_aggregate
from fundlens.operators.tiles import map_tiles
from fundlens.queries.catalog import all_queries
from fundlens.streaming.deduplication import deduplicate_stream

QUERIES = all_queries()
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, small_data_dir, setting, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        QUERIES[name](spark, small_data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("sales_by_state")
    assert (
        "ReadSchema: struct<transaction_id:bigint,amount_inr:double,state:string>"
        in plan
    )
    assert "GreaterThan(amount_inr,0.0)" in plan


@pytest.mark.parametrize(
    "name", ["running_drawdown", "drawdown_episodes", "rolling_sharpe", "var_backtest"]
)
def test_price_queries_shuffle_once_to_deduplicate_and_once_by_fund(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 2
    assert "partial_max(struct(fetched_at" in plan


@pytest.mark.parametrize(
    "name",
    [
        "exposure_by_risk_grade",
        "investor_sector_exposure",
        "nav_trend",
        "transactions_priced",
        "yearly_peer_ranks",
    ],
)
def test_large_table_queries_avoid_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python", "InPandas"):
        assert operator not in plan


def test_join_aggregate_splits_skewed_key_across_tasks(spark, setting):
    for name, value in LOW_SKEW_THRESHOLD_CONF.items():
        setting(name, value)
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn("key", least("id", lit(100)))
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    task_assignments = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(task_assignments) == 50_000
    assert task_assignments["task"].value_counts().max() < 10_000


def test_skewed_fund_joins_are_split_in_externally_created_session(spark):
    external_session = spark.newSession()
    for name, value in LOW_SKEW_THRESHOLD_CONF.items():
        external_session.conf.set(name, value)
    assert (
        external_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
    positions_df = external_session.range(0, 50_000, 1, 8).selectExpr(
        "id AS investor_id", "least(id, 100) AS amfi_code", "1D AS net_units"
    )
    funds_df = external_session.range(101).selectExpr(
        "id AS amfi_code", "'Banks' AS sector", "50D AS weight_pct"
    )
    valued_df = positions.with_market_value(
        positions_df, funds_df.selectExpr("amfi_code", "10D AS nav")
    )
    for joined_df in (
        valued_df,
        positions.compute_sector_exposure(valued_df, funds_df),
    ):
        assert len(joined_df.collect()) == 50_000
        plan = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[0]
        )
        assert re.findall(r"SortMergeJoin(\S*) \[amfi_code", plan) == ["(skew=true)"]


def test_streams_are_deduplicated_without_python_udfs(spark):
    stream_df = deduplicate_stream(spark.readStream.format("rate").load(), "value")
    plan = stream_df._jdf.queryExecution().analyzed().toString()
    assert plan.count("Deduplicate") == 2 and not re.search("Arrow|Pandas|Python", plan)


def test_large_group_tiles_are_bounded_in_size_and_use_all_partitions(spark):
    def describe_tile(tile):
        partition_id = TaskContext.get().partitionId()
        return pd.DataFrame(
            {"task": [partition_id], "members": [max(len(tile.left), len(tile.right))]}
        )

    features_df = spark.range(1000).toDF("member")
    groups_df = features_df.withColumn("peer_group", lit("all")).repartition(
        "peer_group"
    )
    schema = "task int, members int"
    tile_stats = map_tiles(
        groups_df, features_df, describe_tile, schema, block_size=100
    ).toPandas()
    assert len(tile_stats) == 10 * 11 / 2
    assert tile_stats["members"].max() < 150
    assert tile_stats["task"].nunique() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
