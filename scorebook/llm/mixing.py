"""Weighted mixing of sources with exact word budgets.

Each document gets a pseudorandom hash key. A source's documents are sampled in key order, epoch
after epoch, until its budget is exhausted. Only ids and sizes are sorted to find that cutoff; the
texts are then filtered against one cutoff per source and shuffled once to interleave them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.columns import (
    WORD_PATTERN,
    index_range,
    restore_columns,
    set_aside,
    split_words_with_whitespace,
    text_or_empty,
    word_count,
)
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.joins import BROADCAST_BYTES, estimate_size_bytes, lookup_join
from scorebook.workspace import delete_checkpoints


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    ``order_by`` must define a total order. Rows are range-partitioned, so a large group spans many
    partitions. Each partition is summed independently, and the only window over a whole group
    holds one row per partition.
    """
    partitioned = checkpoint_to_storage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    keys = [*group_by, "range"]
    totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*group_by).orderBy("range"))
    offsets = totals.select(*keys, (running_total - F.col("total")).alias("offset"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn("before", F.sum(value).over(window) - value)
    return lookup_join(local_sums, offsets, keys, match_nulls=True).select(
        *df.columns, (F.col("offset") + F.col("before")).alias("before")
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over sorted names, nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_prefix_sum(sources, [], [F.col("source").asc_nulls_last()], F.lit(1))
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("before") % len(pattern)].alias("weight")
    )


def _with_source_columns(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Join a per-source lookup table by broadcast if small enough, else with a splittable join."""
    source_lookup = checkpoint_to_storage(source_lookup)
    if (
        source_lookup.agg(estimate_size_bytes(source_lookup)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        source_lookup = F.broadcast(source_lookup)
    return lookup_join(df, source_lookup, "source", match_nulls=True)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word count of each ``source``.

    Uses water-filling: all sources get the same number of words per unit of weight. When a source
    reaches its cap, the excess is redistributed among the uncapped sources.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = checkpoint_to_storage(
        lookup_join(source_sizes, weights, "source", match_nulls=True)
    )
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(cap, level * weight).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "source", "doc_id", text_or_empty()).alias("key")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each (``doc_id``, ``source``, ``text``) row.

    The mix holds ``fraction`` of all words, allocated by the ``source`` and ``weight`` columns of
    ``weights``. No source is read more than ``max_epochs`` times; any shortfall is redistributed to
    the others. The result has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words
    sampled across all epochs), ``source`` and the random ``key``. A source's ``taken`` sums to its
    rounded target.

    Null is treated as a separate source, and sources without a positive weight contribute nothing.
    A null or empty text has size 0. Duplicate rows are separate documents, sampled consecutively.
    Null ids are kept and other columns ignored. The result does not depend on the partitioning.
    """
    # Identical rows are interchangeable, so any unique id can break ties and spread them over partitions.
    tiebreak = F.monotonically_increasing_id().alias("tiebreak")
    n_words = word_count(text_or_empty()).alias("size")
    doc_sizes = checkpoint_to_storage(
        documents.select("doc_id", "source", n_words, _random_key(seed), tiebreak)
    )
    with_targets = _with_source_columns(
        with_prefix_sum(doc_sizes, ["source"], ["key", "tiebreak"], F.col("size")),
        _compute_source_targets(doc_sizes, weights, fraction, max_epochs),
    )
    delete_checkpoints(doc_sizes)
    size = F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.greatest(
        F.lit(0), F.least(size, budget % epoch_size - F.col("before"))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * size + partial_epoch_words
    )
    return with_targets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "key",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix`, once per ``epoch``, in random order.

    The document that exhausts a source's budget is truncated to fit. Documents without words are
    dropped. Other columns pass through, except one named ``epoch``. If the cutoff falls among rows
    with the same id and text, one representative row is used for all of them.
    """
    plan = checkpoint_to_storage(
        plan_mix(documents, weights, fraction, max_epochs, seed).filter(
            F.col("taken") > 0
        )
    )
    epochs = F.ceil(F.col("taken") / F.col("size")).alias("epochs")
    cutoff = F.max(F.struct(epochs, F.col("key").alias("cut_key"))).alias("last")
    cutoffs = plan.groupBy("source").agg(cutoff).select("source", "last.*")
    is_cutoff = F.col("key") == F.col("cut_key")

    rows = set_aside(documents, "doc_id", "source", "text").filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    rows = _with_source_columns(rows.select("*", _random_key(seed)), cutoffs)
    full_docs = rows.filter(~is_cutoff).withColumn(
        "epochs", F.col("epochs") - (F.col("key") > F.col("cut_key")).cast("int")
    )
    word_limit = (
        F.nullif(F.col("taken") % F.col("size"), F.lit(0))
        .cast("int")
        .alias("last_words")
    )
    cutoff_docs = lookup_join(
        plan.select("source", "key", epochs, word_limit),
        rows.filter(is_cutoff).drop("epochs").dropDuplicates(["source", "key"]),
        ["source", "key"],
        "inner",
        match_nulls=True,
    )
    sampled = full_docs.unionByName(cutoff_docs, allowMissingColumns=True).select(
        "*", F.explode(index_range(F.col("epochs"))).alias("epoch")
    )
    is_truncated = F.col("last_words").isNotNull() & (
        F.col("epoch") == F.col("epochs") - 1
    )
    truncated_text = F.array_join(
        F.slice(split_words_with_whitespace(F.col("text")), 1, F.col("last_words")), ""
    )
    shuffled = (
        sampled.withColumn("key", F.xxhash64("key", "epoch"))
        .hint("rebalance", "key")
        .sortWithinPartitions("key")
    )
    output_columns = {
        "text": F.when(is_truncated, truncated_text).otherwise(F.col("text")),
        "epoch": F.col("epoch"),
    }
    return restore_columns(shuffled, documents, output_columns)
