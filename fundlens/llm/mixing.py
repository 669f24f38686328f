"""Resample sources to target weights with pivotal sampling, using only DataFrame functions.

A source's target implies a fractional copy count for each of its documents. Rounding each count
independently would miss the target by many documents' worth of words. The pivotal method (Deville
and Tillé, 1998) uses dependent rounding instead: it pairs two documents with fractional counts and
makes a random, unbiased transfer of words between them until one count is an integer. The other
document is then paired with the next one.

Each group of a few hundred documents therefore leaves one residual. Residuals are regrouped in a
tree reduction until each source has only one, which is rounded to the nearest integer. A source
thus misses its target by at most half a document, and no task holds more than one group.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundlens.llm.texts import temp_column_name, normalize_text
from fundlens.operators.ranking import with_running_count
from fundlens.runtime import materialize

MAX_COPIES = 3
FAN_IN = 256

_SOURCE_COLUMNS = ("source", "source_size", "target")
# A document in the tree reduction; ``copies`` is fractional until it has been rounded.
_SAMPLING_UNIT_SCHEMA = (
    "struct<doc_id: bigint, size: bigint, n_rows: bigint, copies: double>"
)


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as zero."""
    return regexp_count(normalize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's ``source``, ``doc_id`` and ``size`` in words.

    Rows that match on all three columns are sampled as one unit and counted in ``n_rows``.
    """
    keys = (
        "source",
        col("doc_id").cast("long").alias("doc_id"),
        word_count().alias("size"),
    )
    return materialize(documents.groupBy(*keys).agg(count("*").alias("n_rows")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    source = col("source")
    ranked = with_running_count(
        sizes.select(source).distinct(), [], [source.isNull(), source]
    )
    weight = lit(list(map(float, weights)))[
        (col("preceding") % len(weights)).cast("int")
    ]
    return ranked.select(source, weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Compute each source's ``source_size``, ``n_documents`` and ``target`` word count.

    A ``share`` of the total word count is allocated in proportion to ``weight``. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed until no target
    exceeds its cap. Null is treated as a regular source. Sources without a positive weight get a
    target of zero, and multiple weights for the same source are summed.
    """
    source_weights = weights.select("source", col("weight").cast("double"))
    sources = materialize(
        sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            count("size").alias("n_documents"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("n_documents") > 0)
    )
    weight = col("weight")
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (share * total - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (share * total - capped_words) / uncapped_weight


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Add the source size and target, integer ``copies`` and ``taken`` word count to ``sizes``.

    A document's copy count is its source's target-to-size ratio, rounded up or down. Documents
    without words get no copies. Random values are hashes of ``seed`` and the documents, so the
    result is deterministic regardless of row order and partitioning. Each node of the reduction
    tree combines about ``fan_in`` documents.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    ratio = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    unit = struct("doc_id", "size", "n_rows", ratio.alias("copies")).cast(
        _SAMPLING_UNIT_SCHEMA
    )
    source_targets = targets.withColumnRenamed("source", "name")
    pending = sizes.join(source_targets, col("source").eqNullSafe(col("name"))).select(
        *_SOURCE_COLUMNS, col("n_documents").alias("width"), unit.alias("unit")
    )
    max_width = targets.agg(F.max("n_documents")).first()[0] or 1
    rounded_dfs = []
    while max_width > 1 or not rounded_dfs:
        level = materialize(_reduce_level(pending, (seed, len(rounded_dfs)), fan_in))
        rounded_dfs.append(level.filter(~col("is_residual")))
        pending = level.filter(col("is_residual"))
        max_width = math.ceil(max_width / fan_in)
    return (
        reduce(DataFrame.union, [*rounded_dfs, pending])
        .select(*_SOURCE_COLUMNS, "unit.*")
        .withColumn("copies", F.round("copies").cast("int"))
        .withColumn("taken", col("size") * col("n_rows") * col("copies"))
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count in ``plan``, adding a 1-based ``copy`` index.

    The plan grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    join_key = temp_column_name()
    copies_col = temp_column_name()
    plan_key = struct("source", col("doc_id").cast("long").alias("doc_id"), "size")
    document_key = struct("source", col("doc_id").cast("long"), word_count())
    counts = (
        plan.filter(col("copies") > 0)
        .select(plan_key, "copies")
        .toDF(join_key, copies_col)
    )
    return (
        documents.withColumn(join_key, document_key)
        .join(counts.hint("shuffle_hash"), join_key)
        .withColumn("copy", explode(sequence(lit(1), copies_col)))
        .drop(join_key, copies_col)
    )


def _reduce_level(units: DataFrame, salt: tuple[int, int], fan_in: int) -> DataFrame:
    """Hash units into tree nodes and run pivotal sampling within each node.

    ``width`` is an upper bound on the number of residuals per source.
    """
    width = ceil(col("width") / fan_in)
    salt_cols = list(map(lit, salt))
    node = pmod(xxhash64("unit.doc_id", "unit.size", *salt_cols), width)

    def merge_unit(acc: Column, unit: Column) -> Column:
        """Pair ``unit`` with the current residual, which is the first element of ``acc``."""
        unit_hash = xxhash64(*salt_cols, unit["size"], unit["doc_id"], "source")
        uniform = shiftrightunsigned(unit_hash, 11) / 2.0**53
        return concat(_pivotal_sampling_step(acc[0], unit, uniform), _drop_first(acc))

    node_units = sort_array(collect_list("unit")).cast(
        f"array<{_SAMPLING_UNIT_SCHEMA}>"
    )
    outcome = aggregate(_drop_first(node_units), F.slice(node_units, 1, 1), merge_unit)
    return (
        units.groupBy(*_SOURCE_COLUMNS, width.alias("width"), node.alias("node"))
        .agg(outcome.alias("outcome"))
        .select(
            *_SOURCE_COLUMNS,
            "width",
            posexplode_outer("outcome").alias("place", "unit"),
        )
        .select(
            *_SOURCE_COLUMNS, "width", "unit", (col("place") == 0).alias("is_residual")
        )
    )


def _pivotal_sampling_step(left: Column, right: Column, uniform: Column) -> Column:
    """Transfer words between two units until one has an integer copy count.

    Returns ``[residual, rounded]``. ``left`` either gains or loses the maximum possible amount,
    with probabilities chosen so that its expected change is zero.
    """

    def unit_words(unit: Column) -> Column:
        return greatest(unit["size"] * unit["n_rows"], lit(1))

    def capacity(unit: Column) -> Column:
        return (ceil(unit["copies"]) - unit["copies"]) * unit_words(unit)

    def surplus(unit: Column) -> Column:
        return (unit["copies"] - floor(unit["copies"])) * unit_words(unit)

    def transfer(src: Column, dst: Column) -> Column:
        dst_rounded_up = array(
            src.withField("copies", src["copies"] - capacity(dst) / unit_words(src)),
            dst.withField("copies", ceil(dst["copies"]).cast("double")),
        )
        src_rounded_down = array(
            dst.withField("copies", dst["copies"] + surplus(src) / unit_words(dst)),
            src.withField("copies", floor(src["copies"]).cast("double")),
        )
        return when(capacity(dst) < surplus(src), dst_rounded_up).otherwise(
            src_rounded_down
        )

    gain = least(capacity(left), surplus(right))
    loss = least(surplus(left), capacity(right))
    # If no transfer is possible, one count is already an integer and must be the rounded unit.
    left_gains = when(gain + loss > 0, uniform * (gain + loss) < loss).otherwise(
        surplus(left) > 0
    )
    return when(left_gains, transfer(right, left)).otherwise(transfer(left, right))


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, size(items))
