"""Mix sources to target weights with exact word counts, using distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    regexp_extract_all,
    shiftright,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.corpus import WORD, word_count
from shelfcast.llm.grouping import shuffle_partitions
from shelfcast.operators.ordering import with_rank
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import PRECEDING_FRAME
from shelfcast.runtime import materialize

WEIGHT_CYCLE = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
_RANGES_PER_PARTITION = 4


def cyclic_weights(df: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Return (`source`, `weight`), assigning `cycle` round-robin to the sources in code-point order, nulls last."""
    sources = with_rank(
        df.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    return sources.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    df: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words to sample per row: `row` (input columns), `size`, `source_size`, `target`, `taken`.

    `share` of the total word count is allocated by `weights` (`source`, `weight`). Targets are capped at `max_epochs`
    times the source size, with the excess redistributed by weight. Each source's budget (its rounded target) is met
    exactly: full epochs first, then rows ordered by a hash of `seed` and `doc_id`, truncating the last one.

    Keys are bucketed into ranges. A window computes the running size within each range, offset by the totals of the
    preceding ranges, so sorting is spread across all tasks even when sources are skewed.

    A null source is its own group. Sources without a positive weight get no words, and duplicate weights are summed.
    Null sizes count as 0. Duplicate rows and rows with a null id are treated as usual; empty input returns no rows.
    """
    return _build_plan(df, size, _random_key(seed), weights, share, max_epochs)


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the corpus planned by `plan_mix`, with the input columns and one row per document and sampled epoch.

    At most one copy per source is truncated, at a word boundary; its `n_chars` is updated if that column exists.
    Documents without words are never sampled. Other columns are preserved regardless of their names.

    Planning uses only keys and sizes, and yields one cutoff key per source. Documents are compared with it map-side,
    so only texts at the cutoff are shuffled. All words of such a text are held in memory at once.
    """
    key = _random_key(seed).alias("key")
    sizes = materialize(
        documents.select("doc_id", "source", key, word_count(col("text")).alias("size"))
    )
    cutoffs = materialize(
        _cuts(_build_plan(sizes, col("size"), col("key"), weights, share, max_epochs))
    )
    keyed = documents.filter(col("text").rlike(WORD)).select(
        struct("*").alias("row"), _source_key(), key
    )
    joined = join_dimension(keyed, cutoffs, ["source"], spread_by=["key"], how="inner")
    copies = col("epochs") + zeroifnull((col("key") < col("cut")).cast("long"))
    full_docs = joined.withColumn(
        "copy", explode(array_repeat(lit(0), copies.cast("int")))
    ).select("row.*")
    return full_docs.unionByName(
        _truncate_boundary_rows(joined.filter(col("key") == col("cut")), documents)
    )


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), coalesce(col("doc_id"), xxhash64(to_json(struct("*")))))


def _build_plan(
    df: DataFrame,
    size: Column,
    key: Column,
    weights: DataFrame,
    share: float,
    max_epochs: int,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and max_epochs must be at least 1."
        )
    range_bits = (_RANGES_PER_PARTITION * shuffle_partitions(df)).bit_length()
    keyed = df.select(
        struct("*").alias("row"),
        _source_key(),
        key.alias("key"),
        zeroifnull(size).cast("long").alias("size"),
    ).withColumn("key_range", shiftright("key", 64 - range_bits))

    range_totals = materialize(
        keyed.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    )
    sources = range_totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    range_window = (
        Window.partitionBy("source").orderBy("key_range").rowsBetween(*PRECEDING_FRAME)
    )
    range_offsets = range_totals.withColumn(
        "range_start", zeroifnull(F.sum("words").over(range_window))
    )
    range_offsets = range_offsets.join(
        _compute_source_targets(sources, weights, share, max_epochs), "source"
    )

    row_window = (
        Window.partitionBy("source", "key_range")
        .orderBy("key", "row.doc_id", "size")
        .rowsBetween(*PRECEDING_FRAME)
    )
    row_offset = col("range_start") + zeroifnull(F.sum("size").over(row_window))
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - row_offset, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    joined = keyed.join(range_offsets, ["source", "key_range"])
    return joined.select(
        "row", "size", "source_size", "target", sampled_words.alias("taken")
    )


def _cuts(plan: DataFrame) -> DataFrame:
    """Return each non-empty source's full `epochs`, partial-epoch cutoff key (`cut`) and word budget at it (`owed`)."""
    epochs = call_function("div", F.round("target").cast("long"), col("source_size"))
    non_empty = (
        plan.filter(col("size") > 0)
        .withColumn("epochs", epochs)
        .select("*", "row.source", "row.key")
    )
    by_key = non_empty.groupBy(_source_key(), "epochs", "key").agg(
        F.sum(expr("taken - epochs * size")).alias("owed")
    )
    used_key = when(col("owed") > 0, col("key"))
    return by_key.groupBy("source", "epochs").agg(
        F.max(used_key).alias("cut"), max_by("owed", used_key).alias("owed")
    )


def _truncate_boundary_rows(
    boundary_rows: DataFrame, documents: DataFrame
) -> DataFrame:
    """Truncate rows at each source's cutoff to the remaining budget. Rows share a cutoff only if they share an id."""
    offset = F.sum("size").over(
        Window.partitionBy("source")
        .orderBy("row.doc_id", "size")
        .rowsBetween(*PRECEDING_FRAME)
    )
    budgeted = boundary_rows.withColumn("size", word_count(col("row.text")))
    budgeted = budgeted.withColumn("owed", col("owed") - zeroifnull(offset)).filter(
        col("owed") > 0
    )
    text = _truncate_words(col("row.text"), col("owed").cast("int"))
    truncated = col("row").withField("text", text)
    if "n_chars" in documents.columns:
        truncated = truncated.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )
    return budgeted.select(
        inline(array(when(col("owed") < col("size"), truncated).otherwise(col("row"))))
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("source")


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until no more sources hit their limit."""
    weight = col("weight")
    limit = col("source_size") * max_epochs
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.sum(weight.cast("double")).alias("weight"))
    )
    sources = materialize(
        sources.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )
    level = 0.0
    while True:
        is_capped = limit < weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source", "source_size", least(limit, weight * level).alias("target")
            )
        level = next_level


def _truncate_words(text: Column, num_words: Column) -> Column:
    """Truncate `text` to its first `num_words` words, preserving whitespace."""
    spaced_words = regexp_extract_all(text, lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0)
    return array_join(F.slice(spaced_words, 1, num_words), "")
