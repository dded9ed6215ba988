"""Mix sources to target weights using only DataFrame functions.

Each source gets a word budget. It is filled with full epochs of the source, and the remainder with a
weighted sample without replacement: every document draws an exponential key scaled by its quality
(Efraimidis and Spirakis, 2006), and documents are selected in key order while their running total fits.
This is computed on a narrow table and yields one cutoff per source, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnan,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playtally.llm.columns import unique_column_name, word_count
from playtally.operators.skew import join_lookup, number_rows
from playtally.workspace import materialize

MIN_QUALITY = 1e-6

# Bins per unit of the log sampling key. Each level refines only the bin where the previous level reached the budget.
_BINS_PER_UNIT = (2**4, 2**16)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and null last."""
    sources = docs.select("source").distinct().withColumn("all", lit(0))
    numbered = number_rows(sources, ["all"], [col("source").asc_nulls_last()], "place")
    weights = array(*[lit(float(weight)) for weight in cycle])
    return numbered.select(
        "source",
        get(weights, ((col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def prose_quality(text: Column | str) -> Column:
    """Return a heuristic quality weight: 1 for only letters, digits and spaces, falling steeply with other symbols."""
    symbol_count = regexp_count(text, lit(r"[^a-z\x20\p{L}\p{N}\s]"))
    return F.pow(1 - try_divide(symbol_count, length(text)), 4)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The budget is `budget_share` times the total size, split across sources by `weights` (`source`, `weight`).
    Each target is capped at `max_epochs` times its source's size; the excess is redistributed by weight.
    `size` defaults to the word count of `text` and `quality` to 1. The total size sampled from a source
    differs from its target by at most half the size of the cutoff document and its duplicates. Sampling
    keys depend only on `seed`, `doc_id` and `text`, before scaling by quality.

    A null source is treated like any other, and a source without a positive weight gets no budget. Null
    sizes and empty texts count as 0, and a null or non-positive quality becomes MIN_QUALITY. Rows with the
    same id, text and quality tie, and are included or excluded together. Empty input gives empty output.
    Existing columns with any of the four output names are overwritten, and all others are kept.
    """
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    sampling_key = _log_sampling_key(lit(1.0) if quality is None else quality, seed)
    group_key = struct("source")

    candidates = materialize(
        docs.select(
            group_key.alias("group"), sampling_key.alias("key"), size.alias("size")
        )
    )
    budgets = _compute_budgets(
        candidates,
        weights.select(group_key.alias("group"), "weight"),
        budget_share,
        max_epochs,
    )
    plans = budgets.join(_compute_cutoffs(candidates, budgets), "group", "left")

    source_col = unique_column_name(docs, "mixed_source")
    plan_col = unique_column_name(docs, "mix_plan")
    plans = materialize(
        plans.select(col("group").alias(source_col), struct("*").alias(plan_col))
    )
    docs_with_plan = join_lookup(
        docs.withColumn(source_col, group_key), plans, [source_col]
    )
    source_plan = col(plan_col)
    is_sampled = (
        struct(sampling_key.alias("key"), lit(True).alias("taken"))
        <= source_plan["cutoff"]
    )
    return docs_with_plan.withColumns(
        {
            "size": size,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": source_plan["epochs"] + when(is_sampled, 1).otherwise(0),
        }
    ).drop(source_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each `mix_sources` row `copies` times with a 1-based `epoch`, overwriting any existing `epoch`."""
    copies = col("copies").cast("int")
    return mixed.withColumn(
        "epoch", explode(when(copies > 0, sequence(lit(1), copies)))
    )


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return the log of an exponential draw with rate `quality`. The log preserves order and bins evenly at any scale."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    rate = least(
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)),
        lit(1 / MIN_QUALITY),
    )
    return log(-log(uniform) / rate)


def _compute_budgets(
    candidates: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` and split it into full `epochs` and a remainder (`rest`)."""
    weight = col("weight")
    source_size = col("source_size")
    weights = (
        weights.filter((weight > 0) & ~isnan(weight))
        .groupBy("group")
        .agg(F.max(weight).alias("weight"))
    )
    sizes = candidates.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(weights, "group", "left").fillna(0, ["weight"]))

    # Water-filling: raise the budget per unit of weight until no additional source reaches its cap.
    cap, level = max_epochs * source_size, 0.0
    while True:
        is_capped = level * weight >= cap
        remaining_budget = budget_share * F.sum(source_size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level

    target = least(level * weight, cap.cast("double"))
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    remainder = target - epochs * source_size
    return sources.select(
        "group",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _compute_cutoffs(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each source's `cutoff`: the key where its running total reaches `rest`, and whether it is inclusive.

    The prefix sum runs over bins of keys and then within a single bin, so no task sorts a whole source.
    """
    key = col("key")
    size = col("size")
    remainder = col("rest")
    bins = [lit(0).cast("long"), *[floor(key * count) for count in _BINS_PER_UNIT], key]
    cutoff_bins = budgets.filter(remainder > 0).select(
        "group", bins[0].alias("bin"), remainder
    )
    for coarse_bin, fine_bin in zip(bins, bins[1:]):
        bin_rows = join_lookup(
            candidates.withColumn("bin", coarse_bin),
            materialize(cutoff_bins.drop("size")),
            ["group", "bin"],
        )
        totals = bin_rows.groupBy("group", fine_bin.alias("bin")).agg(
            F.sum(size).alias("size"), F.max(remainder).alias("rest")
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("group").orderBy("bin")) - size
        )
        cutoff_bins = totals.withColumn("rest", remainder - preceding_size).filter(
            (remainder > 0) & (remainder <= size)
        )
    cutoff = struct(col("bin").alias("key"), (2 * remainder >= size).alias("taken"))
    return cutoff_bins.select("group", cutoff.alias("cutoff"))
