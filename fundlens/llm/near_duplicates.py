"""Cluster near-duplicate documents using BagMinHash LSH bands and exact multiset overlap.

1. Sketch each text map-side, and keep one representative (``original``) per distinct shingle bag.
2. Assign each bucket with multiple representatives to a single *candidate group* (``home``).
   Overlapping buckets usually share a group, so a text is shuffled once or twice instead of once
   per band.
3. Split each group into blocks of bounded weight. Each block is verified together with the group's
   most central text, its *anchor*, so a very large group of near-duplicates merges into one
   cluster at linear cost.
4. Texts still outside the anchor's cluster are *outliers* (``strays``). A group with many outliers,
   such as one caused by shared boilerplate, is regrouped by its texts' rarest shingles, which loses
   no matches, and goes through step 3 again.
5. Compare only the remaining outliers across blocks.

Tasks return merged labels rather than matching pairs, and no candidate is dropped. Texts that share
no bucket with another text are not shuffled.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fundlens.llm.key_filter import split_by_bloom_filter
from fundlens.llm.shingles import TOLERANCE, SimilarityConfig
from fundlens.llm.texts import temp_column_name, normalize_text, apply_text_kernel
from fundlens.operators.components import connected_components
from fundlens.operators.joins import join_aggregate
from fundlens.runtime import materialize, repartition_by_keys

BLOCK_WEIGHT = 1 << 19
# Fixed weight added to each text's shingle count, so blocks of short texts are also bounded.
_TEXT_OVERHEAD_WEIGHT = 64
# Up to this many outlier blocks, replicating texts to each is cheaper than shuffling shingles.
_OUTLIER_COUNT_THRESHOLD = 8


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and row count (``n_rows``).

    A cluster contains documents that match directly or transitively, and is identified by its
    lowest id. Null and blank texts are duplicates of each other. Rows that share an id count as one
    document, and rows with a null id are excluded. Other columns are ignored.

    A task verifies at most two blocks of about ``block_weight`` shingles. This setting does not
    affect the result.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"), normalize_text().alias("text")
    )
    schema = "bag binary, shingles bigint, buckets array<bigint>"
    sketches = materialize(
        apply_text_kernel(texts, schema, lambda: similarity.sketch).drop("text")
    )
    min_ids = sketches.groupBy("bag").agg(F.min("doc_id").alias("original"))
    exact_groups = materialize(
        join_aggregate(sketches.select("bag", "doc_id"), min_ids, "bag")
    )
    exact_duplicates = exact_groups.filter(col("doc_id") != col("original"))
    representatives = sketches.join(exact_duplicates, ["bag", "doc_id"], "left_anti")

    weight = (col("shingles") + _TEXT_OVERHEAD_WEIGHT).alias("weight")
    entries = representatives.select(
        "doc_id", weight, explode("buckets").alias("bucket")
    )
    members = materialize(_build_candidate_groups(entries))
    candidates = materialize(_get_candidate_texts(texts, sketches, members))

    clusters = exact_groups.select("doc_id", col("original").alias("label"))
    for roots in _compute_merge_mappings(members, candidates, similarity, block_weight):
        clusters = _relabel(clusters, roots)
    return clusters.groupBy("doc_id").agg(
        F.min("label").alias("class_id"), count("*").alias("n_rows")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each cluster.

    The schema is unchanged, and rows with a null id are kept.
    """
    key = temp_column_name()
    clusters = cluster_near_duplicates(documents, similarity).withColumnRenamed(
        "doc_id", key
    )
    is_duplicate = col(key) != col("class_id")
    affected = materialize(clusters.filter(is_duplicate | (col("n_rows") > 1)))
    keyed = documents.withColumn(key, col("doc_id").cast("long"))
    candidates, unaffected = split_by_bloom_filter(keyed, affected, key)
    deduped = candidates.dropDuplicates([key]).join(
        affected.filter(is_duplicate), key, "left_anti"
    )
    return unaffected.drop(key).union(deduped.drop(key))


def _compute_merge_mappings(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> list[DataFrame]:
    """Return ``node``-to-``root`` mappings that, applied in order, yield each cluster's lowest id."""

    def find_intra_block_edges(group_members: DataFrame) -> DataFrame:
        return _verify(
            _assign_blocks(group_members, block_weight), candidates, similarity
        )

    roots = connected_components(find_intra_block_edges(members))
    if members.filter(col("total") > block_weight).isEmpty():
        return [roots]

    unresolved = _find_unresolved_members(members, roots, block_weight)
    has_many_outliers = col("strays") > _OUTLIER_COUNT_THRESHOLD
    if not unresolved.filter(has_many_outliers).isEmpty():
        entries = _build_prefix_filter_entries(
            unresolved.filter(has_many_outliers), candidates, similarity
        )
        regrouped = materialize(_build_candidate_groups(materialize(entries)))
        roots = connected_components(roots.union(find_intra_block_edges(regrouped)))
        remaining = unresolved.filter(~has_many_outliers).select(regrouped.columns)
        unresolved = _find_unresolved_members(
            remaining.union(regrouped), roots, block_weight
        )
    edges = _verify(_assign_block_pairs(unresolved), candidates, similarity)
    return [roots, connected_components(edges)]


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Combine buckets into candidate groups, returning one row per ``home`` and ``doc_id``.

    Each entry has a ``doc_id``, ``weight`` and ``bucket``. A bucket's pivot is its lowest id, and
    its group id (``home``) is the lowest pivot among that pivot's buckets. Output rows include the
    document's ``weight`` and the group's ``total`` weight and ``anchor``.
    """
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("mates"))
        .filter(col("mates") > 1)
    )
    by_pivot = materialize(
        split_by_bloom_filter(entries, shared_buckets, "bucket")[0]
        .join(shared_buckets, "bucket")
        .groupBy("pivot", "doc_id")
        .agg(F.max("weight").alias("weight"), F.sum("mates").alias("mates"))
    )
    group_ids = by_pivot.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "home")
    members = (
        join_aggregate(by_pivot, group_ids, "pivot")
        .groupBy("home", "doc_id")
        .agg(F.max("weight").alias("weight"), F.sum("mates").alias("mates"))
    )
    group_stats = members.groupBy("home").agg(
        F.sum("weight").alias("total"),
        F.max(struct("mates", "doc_id"))["doc_id"].alias("anchor"),
    )
    return join_aggregate(members, group_stats, "home")


def _get_candidate_texts(
    texts: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` and ``buckets`` of every document in a candidate group."""

    def prefilter_column(df: DataFrame, column: str) -> DataFrame:
        possible_members, _ = split_by_bloom_filter(df, members, "doc_id")
        return possible_members.groupBy("doc_id").agg(F.max(column).alias(column))

    joined = prefilter_column(texts, "text").join(
        prefilter_column(sketches, "buckets"), "doc_id"
    )
    return joined.join(members.select("doc_id"), "doc_id", "left_semi")


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member to one block of its group, and replicate the anchor to every block."""
    n_blocks = ceil(col("total") / block_weight)
    block_ids = when(
        col("doc_id") == col("anchor"), _all_block_ids(n_blocks)
    ).otherwise(array(_hash_block_id(n_blocks)))
    return members.select("home", "doc_id", explode(block_ids).alias("block")).select(
        array("home", "block").alias("tile"),
        "block",
        "doc_id",
        col("doc_id").alias("label"),
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Return the members of groups that span multiple blocks and multiple clusters.

    Adds each member's ``label``, the anchor's label (``main``), and the group's block counts for
    outliers (``strays``) and for the anchor's cluster (``mains``).
    """
    multi_block = members.filter(col("total") > block_weight)
    anchored = _relabel(multi_block.withColumn("label", col("anchor")), roots)
    anchored = anchored.withColumns({"main": col("label"), "label": col("doc_id")})
    labelled = materialize(_relabel(anchored, roots))
    is_outlier = col("label") != col("main")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    block_counts = labelled.groupBy("home").agg(
        count_blocks(is_outlier).alias("strays"),
        count_blocks(~is_outlier).alias("mains"),
    )
    return join_aggregate(labelled, block_counts.filter(col("strays") > 0), "home")


def _build_prefix_filter_entries(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket texts by rare shingles, so that matching texts with different labels share a bucket.

    Matching texts share at least the threshold fraction of either text's shingles. With a text's
    shingles sorted by descending frequency, the rarest shared one must therefore rank at or beyond
    that fraction. This is the prefix filter of Chaudhuri et al., "A Primitive Operator for
    Similarity Joins in Data Cleaning" (2006). Shingles that occur under only one label cannot
    produce new merges and are excluded.
    """
    texts = (
        members.select("doc_id", "weight", "label")
        .distinct()
        .join(candidates, "doc_id")
    )
    hashed = apply_text_kernel(texts, "units array<bigint>", lambda: similarity.units)
    shingles = hashed.select(
        "doc_id", "weight", "label", explode("units").alias("bucket")
    )
    cross_cluster_shingles = (
        shingles.groupBy("bucket")
        .agg(
            count("*").alias("holders"),
            (F.min("label") < F.max("label")).alias("contested"),
        )
        .filter("contested")
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "bucket")
    )
    min_overlap = (similarity.threshold - TOLERANCE) * (
        col("weight") - _TEXT_OVERHEAD_WEIGHT
    )
    return (
        join_aggregate(shingles, cross_cluster_shingles, "bucket")
        .withColumn("place", rank)
        .filter(col("place") >= min_overlap)
        .select("doc_id", "weight", "bucket")
    )


def _assign_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Assign members to block pairs so each outlier shares a tile with every other group member."""
    is_outlier = col("label") != col("main")
    n_outlier = col("strays")
    n_main = col("mains")
    block = when(is_outlier, _hash_block_id(n_outlier)).otherwise(
        n_outlier + _hash_block_id(n_main)
    )
    partner_ids = _all_block_ids(
        when(is_outlier, n_outlier + n_main).otherwise(n_outlier)
    )
    tile = array("home", least("block", "partner"), greatest("block", "partner"))
    assigned = unresolved.select(
        "*", block.alias("block"), explode(partner_ids).alias("partner")
    )
    return assigned.select(tile.alias("tile"), "block", "doc_id", "label")


def _verify(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts within each tile and map each merged ``label`` to its ``lower`` label.

    ``seats`` holds the assignments of documents to tiles and blocks.
    """

    def merge_tile_labels(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
        texts = tile["text"].to_pylist()
        blocks = tile["block"].to_numpy()
        merged = similarity.merge_labels(texts, buckets, labels, blocks)
        return pa.table(
            {"label": labels[merged < labels], "lower": merged[merged < labels]}
        )

    partitioned = repartition_by_keys(
        seats.join(candidates, "doc_id").drop("doc_id"), "tile"
    )
    return partitioned.groupBy("tile").applyInArrow(
        merge_tile_labels, "label bigint, lower bigint"
    )


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("root", "label")).drop("root")


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), n_blocks - 1)
