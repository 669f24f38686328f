"""Transformations that build each warehouse table from its raw source."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    dayofmonth,
    inline,
    lit,
    month,
    quarter,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    year,
)

from fundlens.cleaning.funds import clean_rating_sheet
from fundlens.cleaning.prices import PRICE_COLUMNS, deduplicate_deliveries_low_shuffle
from fundlens.cleaning.transactions import clean_transactions
from fundlens.conventions import VALUATION_DATE
from fundlens.functions.dates import explode_date_range
from fundlens.operators.conform import add_pushdown_barrier, conform_to_schema
from fundlens.operators.repeats import split_duplicate_candidates
from fundlens.sources import schemas
from fundlens.sources.folders import InputFolder
from fundlens.warehouse import schema
from fundlens.warehouse.constraints import DUPLICATE_CANDIDATE_COLUMN
from fundlens.warehouse.schema import IDS_PER_FUND, TableSpec

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)

_MAX_ENCODABLE_FUND_CODE = 2**63 // IDS_PER_FUND - 1


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension: one row per day, with the attributes that reports group by."""
    days = spark.range(0, 1, 1, 1).select(
        explode_date_range(lit(start_date), lit(end_date)).alias("date_key")
    )
    return days.withColumns(
        {
            "year": year("date_key"),
            "month": month("date_key"),
            "month_name": date_format("date_key", "MMMM"),
            "quarter": quarter("date_key"),
            "day_of_week": date_format("date_key", "EEEE"),
        }
    )


def dim_fund(master: DataFrame) -> DataFrame:
    """Build the fund dimension from funds with a non-null fund house and scheme name.

    Only exact duplicates are deduplicated. Conflicting rows for a fund are all kept, even if
    incomplete, so that they fail the primary key check.
    """
    funds = conform_to_schema(master.distinct(), schema.DIM_FUND.columns)
    is_complete = col("fund_house").isNotNull() & col("scheme_name").isNotNull()
    has_conflict = count("*").over(Window.partitionBy("amfi_code")) > 1
    return (
        funds.withColumn("keep", is_complete | has_conflict).filter("keep").drop("keep")
    )


def fact_nav(deliveries: DataFrame, mark_keys: bool = False) -> DataFrame:
    """Build the NAV fact table from published prices, without filling missing dates."""
    deduplicated = deduplicate_deliveries_low_shuffle(
        conform_to_schema(deliveries, schemas.NAV_HISTORY.columns)
    )
    prices = deduplicated.select(*PRICE_COLUMNS)
    facts = conform(
        prices.withColumn("nav_id", fund_day_id(col("date"))), schema.FACT_NAV
    )
    return (
        facts.withColumn(DUPLICATE_CANDIDATE_COLUMN, col("nav_id") < 0)
        if mark_keys
        else facts
    )


def fact_transactions(raw: DataFrame, mark_keys: bool = False) -> DataFrame:
    """Clean and deduplicate transactions, preserving their source IDs.

    A single aggregation by ID removes exact duplicates and detects conflicts. Two rows are kept
    per conflicting ID so that they fail the primary key check. Unique IDs need no aggregation.
    """
    splits = split_duplicate_candidates(
        conform_to_schema(raw, schemas.INVESTOR_TRANSACTIONS.columns), "transaction_id"
    )
    candidates_df, unique_df = (
        conform(clean_transactions(df), schema.FACT_TRANSACTIONS) for df in splits
    )
    content = struct(*candidates_df.drop("transaction_id").columns).alias("content")
    content_bounds = (
        add_pushdown_barrier(candidates_df.select("transaction_id", content), "content")
        .groupBy("transaction_id")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
    )
    has_conflict = col("low") != col("high")
    variants = when(has_conflict, array("low", "high")).otherwise(array("low"))
    deduplicated = content_bounds.select(
        "transaction_id",
        inline(variants),
        has_conflict.alias(DUPLICATE_CANDIDATE_COLUMN),
    )
    facts = unique_df.withColumn(DUPLICATE_CANDIDATE_COLUMN, lit(False)).unionByName(
        deduplicated
    )
    return facts if mark_keys else facts.drop(DUPLICATE_CANDIDATE_COLUMN)


def fact_performance(sheet: DataFrame, as_of: date = VALUATION_DATE) -> DataFrame:
    """Build the performance fact table from the rating sheet's reported returns and expenses."""
    performance = clean_rating_sheet(sheet).withColumn(
        "performance_id", fund_day_id(lit(as_of))
    )
    return conform(performance, schema.FACT_PERFORMANCE).distinct()


def fact_aum(sheet: DataFrame, as_of: date = VALUATION_DATE) -> DataFrame:
    """Build the AUM fact table from the rating sheet, excluding funds with no reported AUM."""
    snapshot = sheet.withColumns(
        {"date_key": lit(as_of), "aum_id": fund_day_id(lit(as_of))}
    )
    return conform(snapshot, schema.FACT_AUM).distinct()


def read_table_source(inputs: InputFolder, spec: TableSpec) -> DataFrame:
    """Return the raw source data that :func:`derive` transforms into the given table."""
    if spec.source is None:
        return dim_date(inputs.spark)
    return inputs.read_identified(spec.source)


def derive(
    spec: TableSpec, source_df: DataFrame, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Build the given warehouse table from its source data.

    The NAV and transaction facts flag duplicate candidates so that the primary key check avoids
    a full shuffle.
    """
    builders = {
        schema.DIM_DATE.name: partial(conform, spec=schema.DIM_DATE),
        schema.DIM_FUND.name: dim_fund,
        schema.FACT_NAV.name: partial(fact_nav, mark_keys=True),
        schema.FACT_TRANSACTIONS.name: partial(fact_transactions, mark_keys=True),
        schema.FACT_PERFORMANCE.name: partial(fact_performance, as_of=as_of),
        schema.FACT_AUM.name: partial(fact_aum, as_of=as_of),
    }
    return builders[spec.name](source_df)


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Resolve column aliases, select the table's columns and drop rows missing a required value."""
    return conform_to_schema(rows, spec.columns).dropna(subset=list(spec.required))


def fund_day_id(day: Column) -> Column:
    """Encode fund code and date as a surrogate key: 700123 on 2024-04-03 becomes 70012320240403.

    The key needs no shuffle or counter and is stable across loads and merges. Values outside the
    encodable range fall back to a negative hash; the primary key check detects any collisions.
    """
    code = col("amfi_code")
    encoded_id = (
        code * IDS_PER_FUND + year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    )
    is_encodable = code.between(0, _MAX_ENCODABLE_FUND_CODE) & year(day).between(
        0, 9999
    )
    return when(is_encodable, encoded_id).otherwise(
        -1 - shiftrightunsigned(xxhash64(code, day), 1)
    )
