"""Tests for output size, shuffle volume and per-task input size. All test data is synthetic."""

import gzip
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, spark_partition_id

from fundlens import runtime
from fundlens.cleaning import prices
from fundlens.models.lapse import build_active_investor_snapshots
from fundlens.operators import repeats
from fundlens.plans.cleaning import clean_dataset
from fundlens.quality.profile import profile_dataset
from fundlens.sources import csv_files, schemas
from fundlens.sources.folders import OutputFolder
from fundlens.warehouse.rows import fact_nav, fact_transactions
from tests.support import day, make_df, timestamp_at, raw_transaction, collect_tuples


def get_shuffle_metrics(plan, metric_name: str) -> list[int]:
    """Return the given metric for each shuffle in a plan that ran without adaptive execution."""
    node_metrics = (
        [plan.metrics().apply(metric_name).value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return node_metrics + [
        value for child in children for value in get_shuffle_metrics(child, metric_name)
    ]


def test_cleaned_datasets_are_gzipped_unless_compression_is_disabled(spark, tmp_path):
    session = spark.newSession()
    df = make_df(session, "branch string", [("Pune",)])
    output_folder = OutputFolder(session, tmp_path)
    assert collect_tuples(clean_dataset("branches", df, output_folder)) == [("Pune",)]
    (part_file,) = tmp_path.glob("*/part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"branch\nPune\n"

    session.conf.set(csv_files.COMPRESSION_SETTING, "none")
    clean_dataset("branches", df, output_folder)
    (part_file,) = tmp_path.glob("*/part-*")
    assert part_file.read_bytes() == b"branch\nPune\n"


def test_fact_rows_with_unique_keys_are_not_shuffled(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    transactions_df = make_df(
        spark, schemas.INVESTOR_TRANSACTIONS, map(raw_transaction, [0, *range(100)])
    )
    navs_df = make_df(
        spark,
        schemas.NAV_HISTORY,
        [(1, day(n), 9, timestamp_at(0)) for n in [0, *range(100)]],
    )
    for build_facts, raw_df in (
        (fact_transactions, transactions_df),
        (fact_nav, navs_df),
    ):
        facts_df = build_facts(raw_df.repartition(2, lit(0)))
        partition_ids = facts_df.withColumn("task", spark_partition_id()).toPandas()[
            "task"
        ]
        assert sorted(partition_ids.value_counts()) == [1, 99]


@pytest.mark.parametrize("filter_words", [repeats.FILTER_WORDS, 1])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", filter_words)
    deliveries = [(1, day(n), 10, timestamp_at(0)) for n in [*range(60), *range(30)]]
    edge_cases = [
        (1, day(40), 11, timestamp_at(1)),
        (1, day(41), -1, timestamp_at(1)),
        *[(None, None, 5)] * 2,
    ]
    df = make_df(spark, schemas.NAV_HISTORY, deliveries + edge_cases)
    assert collect_tuples(
        repeats.distinct_rows(df, "amfi_code", "date")
    ) == collect_tuples(df.distinct())
    actual_df = prices.deduplicate_deliveries_low_shuffle(df)
    expected_df = prices.deduplicate_deliveries(df)
    assert (actual_df.dtypes, collect_tuples(actual_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )


def test_single_partition_csv_output_is_split_for_parallel_reads(spark, tmp_path):
    stored_df = OutputFolder(spark, tmp_path).write_csv(
        "ids", spark.range(0, 600_000, 1, 1)
    )
    assert collect_tuples(stored_df.agg(count("*"), F.sum("id"))) == [
        (600_000, sum(range(600_000)))
    ]
    rows_per_file_df = stored_df.groupBy("_metadata.file_name").count()
    assert collect_tuples(rows_per_file_df, "count") == [
        (100_000,),
        (250_000,),
        (250_000,),
    ]
    assert stored_df.rdd.getNumPartitions() > 1


def test_payments_are_not_shuffled_once_per_snapshot(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    # Each of 50 investors makes two payments a day for 20 days.
    payments_df = spark.range(0, 2000, 1, 20).select(
        (col("id") % 50).alias("investor_id"),
        lit(None).cast("long").alias("amfi_code"),
        date_add(lit(day(0)), (col("id") / 100).cast("int")).alias("transaction_date"),
        lit("SIP").alias("transaction_type"),
    )
    snapshots_df = build_active_investor_snapshots(
        payments_df, [day(20 + offset) for offset in range(9)], 90
    )
    assert [(row.sip_count, row.last_sip_date) for row in snapshots_df.collect()] == [
        (40, day(19))
    ] * 450
    plan = snapshots_df._jdf.queryExecution().executedPlan()
    assert max(get_shuffle_metrics(plan, "shuffleRecordsWritten")) <= 1000


def test_small_tasks_scales_partitions_with_input_size_and_restores_config(
    spark, tmp_path, monkeypatch
):
    def get_partition_counts():
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return df.select("id").rdd.getNumPartitions(), shuffle_partitions

    monkeypatch.setattr(runtime, "SCAN_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(runtime, "SHUFFLE_BYTES_PER_TASK", 10_000)
    df = OutputFolder(spark, tmp_path).write_parquet(
        "many ids", spark.range(0, 50_000, 1, 1)
    )
    original_counts = get_partition_counts()
    with runtime.small_tasks(spark, df):
        assert min(get_partition_counts()) > 10 > max(original_counts)
    assert get_partition_counts() == original_counts


def test_gzipped_csv_is_inspected_without_sorting_its_lines(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(dataframe_cls, "collect", explain_and_collect)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'id,note\n1,"two\nlines"\n'))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id,note\n2,plain\n"))
    records_df = csv_files.read_records(spark, str(tmp_path))
    plan = capsys.readouterr().out
    assert "min_by" in plan and "Sort" not in plan
    assert collect_tuples(csv_files.filter_well_formed(records_df)) == [
        ("1", "two\nlines"),
        ("2", "plain"),
    ]


def test_profile_compares_only_duplicate_candidates(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    wide_rows = [(f"{number:01000d}", None, 1.0) for number in range(1000)]
    duplicates = [("a", "a", number) for number in (0.0, -0.0, math.nan, -math.nan)]
    hash_collisions = [("b", None, None), (None, "b", None)]
    df = make_df(
        spark,
        "one string, other string, number double",
        wide_rows + duplicates + hash_collisions,
    )
    profile_df = profile_dataset("notes", df)
    actual = [
        (row.missing_count, row.row_count, row.duplicate_rows)
        for row in profile_df.collect()
    ]
    assert actual == [(1, 1006, 2), (1001, 1006, 2), (4, 1006, 2)]
    assert (
        sum(
            get_shuffle_metrics(
                profile_df._jdf.queryExecution().executedPlan(), "dataSize"
            )
        )
        < 100_000
    )
