"""Apply incremental warehouse updates: backfills, distributor corrections and price refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, equal_null, lit, nvl2, when

from fundlens.functions.dates import utc_date
from fundlens.operators.ranking import first_per_group
from fundlens.plans.summaries import summary
from fundlens.runtime import cached, materialize
from fundlens.sources import distributor_files, payloads, schemas
from fundlens.sources.folders import InputFolder, OutputFolder
from fundlens.warehouse.constraints import is_allowed
from fundlens.warehouse.rows import fact_nav, fact_transactions
from fundlens.warehouse.schema import FACT_NAV, FACT_TRANSACTIONS
from fundlens.warehouse.store import Warehouse


def backfill_transactions(
    spark: SparkSession, raw_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append the raw transactions to the fact table, batched by UTC year of ``received_at``.

    Returns the rows received, rows added and resulting table size for each batch. The last two
    come from the table's commit history, so a rerun reports the same counts.
    """
    layout = schemas.INVESTOR_TRANSACTIONS.requiring("transaction_id", "received_at")
    raw_df = InputFolder(spark, raw_dir).read(layout)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(FACT_TRANSACTIONS)
    staged_df = materialize(
        raw_df.withColumn("year", F.year(utc_date("received_at"))), "year"
    )
    # Safe to collect: one row per calendar year.
    yearly_counts = staged_df.groupBy("year").count().collect()

    batch_stats = []
    for year, received_count in sorted(yearly_counts):
        batch = staged_df.filter(col("year") == year)
        warehouse.append(
            FACT_TRANSACTIONS, fact_transactions(batch, mark_keys=True), str(year)
        )

        batch_commits = [
            commit for commit in table.live_commits() if commit.label == str(year)
        ]
        added_count = sum(commit.row_count for commit in batch_commits)
        batch_stats.append(
            (year, received_count, added_count, table.size_after(batch_commits[-1]))
        )
    ddl = "batch_year int, rows_received bigint, rows_added bigint, rows_stored bigint"
    return summary(spark, batch_stats, ddl)


def merge_corrections(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, quarantine_dir: str
) -> DataFrame:
    """Upsert distributors' new and corrected transactions into the fact table.

    For each transaction ID, the last valid line of the most recently received file replaces the
    whole row. Rejected lines are quarantined in ``refused_changes``. Returns the merged table with
    an ``action`` per row: inserted, replaced or kept.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.loaded_table(FACT_TRANSACTIONS)
    files = InputFolder(spark, raw_dir).read(schemas.TRANSACTION_FILES)
    reason = coalesce(
        "reason",
        when(col("transaction_id").isNull(), "no_transaction_id"),
        when(~is_allowed(FACT_TRANSACTIONS, "transaction_type"), "unknown_type"),
    )
    with cached(
        distributor_files.parse_lines(files).withColumn("reason", reason)
    ) as lines:
        OutputFolder(spark, quarantine_dir).set_aside(
            "refused_changes", distributor_files.get_rejected_lines(lines)
        )
        latest_df = first_per_group(
            lines.filter(col("reason").isNull()),
            ["transaction_id"],
            [desc("received_at"), desc("file_id"), desc("line_no")],
        )
        merge_results = warehouse.merge(FACT_TRANSACTIONS, latest_df)

    is_new = col("is_new")
    action = when(is_new, "inserted").when(~is_new, "replaced").otherwise("kept")
    merged_df = table.read().join(merge_results, "transaction_id", "left")
    return merged_df.withColumn("action", action).drop("is_new")


def refresh_prices(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, quarantine_dir: str
) -> DataFrame:
    """Upsert new and restated prices from each fund's latest fetch into the NAV fact table.

    Fetched prices always take precedence, and no rows are deleted. Items with an invalid date or
    price are quarantined in ``refused_prices``. Returns the merged table with each price's
    ``previous_nav`` and ``action``: inserted, updated or unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.loaded_table(FACT_NAV)
    fetches = payloads.parse_fetches(
        InputFolder(spark, raw_dir).read(schemas.NAV_PAYLOADS)
    )
    with cached(
        payloads.validate_price_items(payloads.get_latest_histories(fetches))
    ) as items:
        OutputFolder(spark, quarantine_dir).set_aside(
            "refused_prices",
            items.filter(col("reason").isNotNull()).drop("price_date", "price"),
        )
        valid_df = items.filter(col("reason").isNull()).select(
            "scheme_code", "price_date", "price"
        )
        incoming_df = materialize(fact_nav(valid_df.toDF("amfi_code", "date", "nav")))

    # Each fetch contains the fund's full, mostly unchanged history, so merge only the changes.
    existing_df = table.read(within=table.reach_of(incoming_df)).select(
        "nav_id", col("nav").alias("old")
    )
    changes = materialize(
        incoming_df.join(existing_df, "nav_id", "left").filter(
            ~equal_null("nav", "old")
        )
    )
    warehouse.merge(FACT_NAV, changes)

    change_type = nvl2("old", lit("updated"), lit("inserted")).alias("change")
    return (
        table.read()
        .join(changes.select("nav_id", "old", change_type), "nav_id", "left")
        .select(
            "amfi_code",
            col("date_key").alias("date"),
            "nav",
            nvl2("change", "old", "nav").alias("previous_nav"),
            coalesce("change", lit("unchanged")).alias("action"),
        )
    )
