"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled by hash and concatenated, once per epoch, and the resulting
word stream is split into fixed-size blocks. The mix is a sequence of slots. Slot i is assigned to
the source whose cumulative weight interval contains ``i * golden ratio mod 1``, and a source's
k-th slot takes its k-th block. Unlike random sampling, this keeps every contiguous range of slots
within a few blocks of the target proportions. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.execution import checkpoint_narrow
from tallyloom.llm.documents import with_row_key, row_key, text_or_empty, words
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.skew import broadcast_or_salted_join, hot_keys, salted_join

# Fractional part of the golden ratio, as a decimal literal so its multiples are exact for any slot.
GOLDEN_RATIO_CONJUGATE = "0.6180339887498948482045BD"

_STRIDES = 4096


@dataclass(frozen=True)
class MixPlan:
    """A computed mixing plan. It contains no document text.

    ``members`` has one row per document: its ``serial``, ``doc_id`` and ``size``, and its source's
    ``source_size`` and ``target``. ``pieces`` maps document chunks to slots: for a given ``epoch``,
    ``n_words`` words starting at ``first_word`` are placed at offset ``place`` in block ``slot``.
    """

    members: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document with its sampled word count (``taken``), summed over epochs."""
        sampled_counts = self.pieces.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        with_counts = self.members.join(sampled_counts, "serial", "left").fillna(
            0, "taken"
        )
        return with_counts.select("doc_id", "size", "source_size", "target", "taken")

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return the planned ``documents`` in schedule order, once per epoch that samples them.

        Texts are never truncated: a document that straddles its source's quota is kept if at least
        half of its words are sampled.
        """
        occurrences = (
            self.pieces.groupBy("serial", "key", "size", "epoch")
            .agg(
                F.sum("n_words").alias("taken"),
                F.min(struct("slot", "place")).alias("start"),
            )
            .filter("2 * taken >= size")
        )
        unique_docs = with_row_key(documents, "text", "source").dropDuplicates(["key"])
        start_positions = checkpoint_narrow(occurrences.select("key", "start"))
        # A plain join reuses the partitioning from deduplication, avoiding another shuffle of the texts.
        scheduled_docs = start_positions.join(unique_docs, "key")
        if skewed_keys := hot_keys(start_positions, ["key"]):
            scheduled_docs = salted_join(
                start_positions, unique_docs, ["key"], ["start"], "inner", skewed_keys
            )
        return scheduled_docs.orderBy("start").select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``documents``, by ``weights`` (source, weight).

    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed to the
    others by weight. Each source meets its target to the nearest word, and the plan is
    deterministic. Null is a valid source, and sources without a positive weight are not sampled.
    Texts that are null or have no words have size 0 and are never sampled. Duplicate rows are
    separate documents. A long text may span any number of blocks. Empty input gives an empty plan.
    """
    doc_sizes = checkpoint_narrow(
        documents.select(
            monotonically_increasing_id().alias("serial"),
            row_key("text", "source").alias("key"),
            "doc_id",
            _source_join_key(),
            size(words(text_or_empty())).cast("bigint").alias("size"),
        )
    )
    sources = checkpoint_narrow(
        _compute_source_targets(doc_sizes, weights, share, max_epochs)
    )
    sort_hash = xxhash64("key", lit(seed))
    members = broadcast_or_salted_join(doc_sizes, sources, ["origin"], ["serial"])
    members = checkpoint_narrow(
        _with_offsets(
            members,
            ["origin"],
            _hash_to_unit_interval(sort_hash),
            [sort_hash, "key", "serial"],
            "size",
        )
    )
    schedule = _schedule_blocks(sources, block_words)
    chunks = _split_into_blocks(members, block_words).join(
        schedule, ["origin", "block"]
    )
    return MixPlan(members, chunks)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = documents.select(col("source").cast("string")).distinct()
    ranked = with_row_index(sources, [asc_nulls_last("source")], "rank")
    weight = lit(list(map(float, cycle)))[(col("rank") % len(cycle)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Hash the source into a fixed-width, null-safe join key."""
    source = col("source").cast("string")
    return struct(xxhash64(source).alias("high"), F.hash(source).alias("low")).alias(
        "origin"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count and round it to an integer ``quota``.

    Uses water-filling: raise the words per unit of weight until no further source reaches its cap.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_narrow(source_sizes.join(source_weights, "origin", "left"))
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(words_per_weight * weight, cap)
    quota = F.round(target).cast("bigint")
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each (``origin``, ``block``) pair.

    The unit interval is divided into one cell per block, and each source gets a contiguous range
    of cells. Gaps between n golden-ratio points are less than 2 / n, so twice as many points as
    cells is enough to schedule every block. Slots whose source is exhausted stay empty, which is
    the case for nearly all slots in the second half.
    """
    num_blocks = expr(f"(quota + {block_words - 1}) DIV {block_words}").alias("blocks")
    allocations = sources.filter("quota > 0").select("origin", num_blocks)
    num_cells, num_sources = allocations.selectExpr(
        "coalesce(sum(blocks), 1)", "count(*)"
    ).first()
    sort_hash = xxhash64("origin")
    allocations = _with_offsets(
        allocations,
        [],
        _hash_to_unit_interval(sort_hash),
        [sort_hash, "origin"],
        "blocks",
    )

    # Bin the cells into strides so that points can be matched to sources with an equi-join.
    stride = 1 + num_cells // max(num_sources, _STRIDES)
    cell_ranges = allocations.selectExpr(
        "origin",
        "blocks",
        "offset AS first_cell",
        f"explode(sequence(offset DIV {stride}, (offset + blocks - 1) DIV {stride})) AS stride",
    )
    point = f"double(CAST(id AS DECIMAL(14, 0)) * {GOLDEN_RATIO_CONJUGATE} % 1)"
    slots = (
        sources.sparkSession.range(2 * num_cells)
        .selectExpr("id AS slot", f"floor({point} * {num_cells}) AS cell")
        .withColumn("stride", expr(f"cell DIV {stride}"))
        .join(cell_ranges, "stride")
        .filter("cell >= first_cell AND cell < first_cell + blocks")
        .select("origin", "blocks", "slot")
    )
    ranked = _with_offsets(
        checkpoint_narrow(slots),
        ["origin"],
        col("slot") / (2 * num_cells),
        ["slot"],
        lit(1),
    )
    return ranked.filter("offset < blocks").selectExpr(
        "origin", "offset AS block", "slot"
    )


def _split_into_blocks(members: DataFrame, block_words: int) -> DataFrame:
    """Split documents at the block boundaries of their source's word stream, up to the quota."""
    return (
        members.filter("size > 0 AND offset < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - offset - 1) DIV source_size)) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + offset AS start")
        .selectExpr("*", "least(start + size, quota) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS cut")
        .selectExpr(
            *("serial", "key", "size", "origin", "block", "epoch"),
            f"cut % {block_words} AS place",
            "cut - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - cut AS n_words",
        )
    )


def _with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    relative_position: Column,
    order_by: Sequence[Column | str],
    amount: Column | str,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group.

    ``relative_position`` must increase from 0 to 1 along ``order_by``. It splits each group into
    range buckets, so a window partition holds one bucket or one total per bucket, never a whole
    group.
    """

    def exclusive_prefix_sum(value: Column | str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("stretch", floor(relative_position * num_buckets))
    bucket_key = [*group_cols, "stretch"]
    bucket_totals = df.groupBy(*bucket_key).agg(F.sum(amount).alias("total"))
    bucket_offset = exclusive_prefix_sum(
        "total", Window.partitionBy(*group_cols).orderBy("stretch")
    )
    local_offset = exclusive_prefix_sum(
        amount, Window.partitionBy(*bucket_key).orderBy(*order_by)
    )
    joined = df.join(
        bucket_totals.select(*bucket_key, bucket_offset.alias("offset")), bucket_key
    )
    return joined.withColumn("offset", col("offset") + local_offset).drop("stretch")


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Scale a signed 64-bit hash to the interval [0, 1]."""
    return hash_col / 2.0**64 + 0.5
