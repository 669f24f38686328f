"""Five-stage pipeline that builds a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous one, and all but the last preserve the ``documents`` schema. Every stage
processes untruncated text, passes extra columns through, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fundlens.llm.decontamination import drop_contaminated
from fundlens.llm.language import fit_language_model, filter_by_language
from fundlens.llm.mixing import apply_mix
from fundlens.llm.near_duplicates import drop_near_duplicates
from fundlens.llm.queries import plan_source_mix
from fundlens.llm.secret_scan import redact_secrets
from fundlens.llm.tables import read_table, resolve_state_dir
from fundlens.runtime import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents in unknown languages.

    Filtering uses only the text, so duplicate rows and null labels or ids are kept. Texts that are
    null or contain no letters are dropped. If no document is labelled, all other rows are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and blank texts count as duplicates of each other. Rows sharing an id are deduplicated to
    one row, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even lightly edited, or a long excerpt of one.

    Filtering uses only the text. Null and empty texts and uncontaminated duplicate rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder and update ``n_chars`` for redacted texts.

    All rows are kept, including duplicates, and null texts remain null.
    """
    return redact_secrets(docs, resolve_state_dir(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight.

    ``copy`` numbers the copies and overwrites any existing column of that name. Null is treated as
    its own source, texts with no words are dropped, and duplicate rows are sampled identically.
    """
    return apply_mix(docs, plan_source_mix(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="Parquet folder to create")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
