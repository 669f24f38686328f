"""Predefined ``(spark, sf_dir)`` queries that apply each corpus operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    crc32,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from fundlens.llm import mixing
from fundlens.llm.decontamination import find_contamination
from fundlens.llm.language import fit_language_model, identify_language
from fundlens.llm.near_duplicates import cluster_near_duplicates
from fundlens.llm.personal_data import replace_personal_data
from fundlens.llm.search import quantize, find_top_k_matches
from fundlens.llm.secret_scan import BASE_RULES, REPORT_RULES, scan_secrets
from fundlens.llm.tables import read_table, resolve_state_dir
from fundlens.llm.token_counts import count_tokens, load_tokenizer_file
from fundlens.llm.toxicity import fit_toxicity_model, score_toxicity
from fundlens.operators.joins import join_aggregate

QUANTIZATION_LEVELS = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)

SURROGATE_KEY_SETTING = "spark.fundlens.llm.surrogateSecret"
# This key is public, so it is only suitable for demos.
DEMO_SURROGATE_KEY = "fundlens trial key"


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th quantized embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", QUANTIZATION_LEVELS).alias("embedding")
    )
    return find_top_k_matches(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of base-rule findings, and all spans."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(
        documents, resolve_state_dir(spark, "secret-ledger"), REPORT_RULES
    ).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of labels from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cache_dir = resolve_state_dir(spark, "token-counts")
    return count_tokens(
        documents, load_tokenizer_file(TOKENIZER_FILE), cache_dir
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest id."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id"
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of its surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    return replace_personal_data(read_table(spark, sf_dir, "documents"), key).select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain or quote benchmark items, and report the closest match."""
    documents = read_table(spark, sf_dir, "documents")
    matches = find_contamination(documents, read_table(spark, sf_dir, "benchmark"))
    by_document = matches.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("distance", "item_id", "start", "end", "partial")).alias(
            "closest"
        ),
    )
    return join_aggregate(
        documents.select("doc_id"), by_document, "doc_id", "left"
    ).select(
        "doc_id",
        col("closest").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.*",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with source weights 5, 2, 1, 5, ..."""
    plan = plan_source_mix(read_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Compute each document's copy count for a mix the same size as the corpus."""
    sizes = mixing.compute_document_sizes(documents)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.sample_copy_counts(sizes, targets)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
