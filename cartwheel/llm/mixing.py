"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only the DataFrame API."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.llm.selection import row_as_struct
from cartwheel.llm.words import WORD_PATTERN
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_position, with_running_aggregates
from cartwheel.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_RANDOM_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, text, source) row to include in a training mix.

    A document's `size` is its word count. The budget, `budget_share` times the total word count,
    is split across sources by `weights`: either a mapping by name, where missing sources get weight
    0, or a sequence cycled over the sources in code-point order, nulls last. Each `target` is capped
    at `max_epochs` times its `source_size`; the excess is redistributed to other sources by weight.

    Each source first contributes as many full epochs as fit. For the remainder, its documents are
    sorted by an exponential draw divided by their `quality`, and whole documents are selected while
    doing so brings the total closer to the target. A source therefore misses its target by at most
    half a document. `quality` defaults to the text's lexical diversity. Large sources are sorted
    across partitions, never in a single task.

    Returns doc_id, size, source_size, target, taken (words across all copies), copies, source and
    version (a hash of text and source). Draws are hash-based, so results are deterministic, and ties
    are broken by doc_id. Null and empty texts have size 0 and no copies. A null source is treated
    like any other. Documents with null, NaN or non-positive quality sort last. Rows with a null id
    are dropped, and rows with the same id are each sampled. Other columns are ignored. Empty input
    produces empty output.
    """
    if budget_share < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive."
        )
    sized_docs = materialize(_compute_sizes_and_draws(docs, quality, seed))
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(source_sizes, weights)), budget_share, max_epochs
    )

    size = col("size")
    source_size = col("source_size")
    ordered = with_running_aggregates(
        sized_docs, ["source"], ["draw", "doc_id", "version"], ahead=total(size)
    )
    full_epochs = floor(try_divide("target", source_size))
    is_sampled = col("ahead") + size / 2 <= col("target") - full_epochs * source_size
    copies = when(size > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return lookup(ordered, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "source",
        "version",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` by their `mix_sources` copy counts, preserving all columns."""
    copy_counts = mix.groupBy("doc_id", "version").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    rows = docs.select(col("doc_id").cast("long"), _version_hash(), row_as_struct(docs))
    # Duplicate rows share one summed copy count, so deduplicate before the join.
    deduplicated = rows.dropDuplicates(["doc_id", "version"])
    return deduplicated.join(copy_counts, ["doc_id", "version"]).select(
        inline(array_repeat("row", col("copies")))
    )


def _version_hash() -> Column:
    return xxhash64("text", isnull("text"), "source").alias("version")


def _compute_sizes_and_draws(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    tokenized = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        _version_hash(),
        words.alias("words"),
        lit(quality).cast("double").alias("quality"),
    )
    size = F.size("words").cast("long")
    # Use Herdan's C, which is nearly independent of text length.
    lexical_diversity = try_divide(log1p(F.size(array_distinct("words"))), log1p(size))
    weight = lexical_diversity if quality is None else nanvl("quality", lit(0.0))
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _RANDOM_BITS)
    exponential = -log((random_bits + 0.5) / 2**_RANDOM_BITS)
    draw = when(weight > 0, exponential / weight).otherwise(math.inf)
    return tokenized.select(
        "doc_id", "source", "version", size.alias("size"), draw.alias("draw")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        key, weights_by_key = col("source"), weights
    else:
        key, weights_by_key = (col("position") - 1) % len(weights), dict(
            enumerate(weights)
        )
        sources = with_position(sources, [isnull("source"), col("source")])
    if not weights_by_key or min(weights_by_key.values()) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    cases = [
        when(key.eqNullSafe(name), float(weight))
        for name, weight in weights_by_key.items()
    ]
    return sources.select(
        "source", "source_size", coalesce(*cases, lit(0.0)).alias("weight")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling until the budget is allocated or every source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        budget = F.sum("source_size") * float(budget_share)
        remaining_budget = budget - zeroifnull(F.sum(when(is_capped, cap)))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight
