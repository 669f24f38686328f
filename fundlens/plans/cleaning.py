"""Clean the datasets in a raw folder and write them to a processed folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.funds import clean_rating_sheet
from fundlens.cleaning.prices import (
    PRICE_COLUMNS,
    forward_fill_prices,
    find_conflicting_prices,
    deduplicate_deliveries_low_shuffle,
)
from fundlens.cleaning.transactions import clean_transactions
from fundlens.errors import ConfigurationError
from fundlens.operators.conform import project_to_schema
from fundlens.plans.summaries import summary
from fundlens.runtime import cached, run_concurrently
from fundlens.sources import schemas, storage
from fundlens.sources.folders import InputFolder, OutputFolder

CLEANED_SUFFIX = "_cleaned"


def clean_raw_folder(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> DataFrame:
    """Clean each raw dataset into ``<name>_cleaned.csv`` and return input and output row counts.

    CSV datasets without a declared schema are also cleaned; other files are ignored. Missing known
    datasets are reported without failing the job. CSV records that are malformed or contain an
    unparseable value are listed in the quarantine output ``<name>_flaws``.
    """
    if storage.is_same_location(spark, raw_dir, processed_dir):
        raise ConfigurationError(
            "Cleaning into the raw folder itself could overwrite raw data"
        )
    output_folder = OutputFolder(spark, processed_dir)
    input_folder = InputFolder(spark, raw_dir, quarantine=output_folder)
    readers = {
        layout.name: partial(input_folder.read_as_delivered, layout)
        for layout in input_folder.available(schemas.FLAT_DATASETS)
    }
    for name in input_folder.other_csv_names(schemas.ALL_DATASETS):
        readers[name] = partial(input_folder.read_other_csv, name)

    def clean_and_count(name: str) -> tuple[str, str, int, int]:
        raw_df = readers[name]()
        rows_written = (
            clean_dataset(name, raw_df, output_folder).count() if raw_df.columns else 0
        )
        return (
            name,
            name + CLEANED_SUFFIX,
            input_folder.count_records(name),
            rows_written,
        )

    row_counts = run_concurrently(
        spark, {name: partial(clean_and_count, name) for name in readers}
    )
    summary_schema = (
        "dataset string, output_name string, rows_read bigint, rows_written bigint"
    )
    return summary(spark, row_counts.values(), summary_schema)


def clean_dataset(
    name: str, raw_df: DataFrame, output_folder: OutputFolder
) -> DataFrame:
    """Apply the cleaning rules for dataset ``name``, write it, and return the written data.

    Prices are forward-filled into daily series, with conflicts written to ``price_conflicts``.
    Transactions and the rating sheet are standardised. All other datasets are deduplicated.
    """
    write_cleaned = partial(
        output_folder.write_csv, name + CLEANED_SUFFIX, compress=True
    )
    if name == schemas.NAV_HISTORY.name:
        with cached(
            project_to_schema(raw_df, schemas.NAV_HISTORY.columns)
        ) as raw_prices:
            deduplicated = deduplicate_deliveries_low_shuffle(raw_prices)
            output_folder.set_aside(
                "price_conflicts", find_conflicting_prices(deduplicated)
            )
            return write_cleaned(
                forward_fill_prices(deduplicated.select(*PRICE_COLUMNS))
            )
    if name == schemas.INVESTOR_TRANSACTIONS.name:
        return write_cleaned(clean_transactions(raw_df))
    if name == schemas.SCHEME_PERFORMANCE.name:
        return write_cleaned(clean_rating_sheet(raw_df))
    return write_cleaned(raw_df.distinct())
