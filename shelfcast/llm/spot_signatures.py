"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

A *spot signature* is a stop word, the anchor, plus the chain of content words that follows it. Anchors are frequent in
prose and rare in menus and banners, so the signature set captures a page's main content. To cover lists, code and
other languages, the start of a text and a fixed fraction of all content words also act as anchors.

Two sets can only be similar if their lengths are, so sets are partitioned by length and compared only within the same
or adjacent partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    crc32,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import bind, document_key, normalized_words
from shelfcast.llm.grouping import connected_components, with_group_aggregates
from shelfcast.operators.skew import join_dimension
from shelfcast.runtime import materialize

# Articles, forms of "to be" and the most common connectives in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be and of to that "
    "der die das den dem ein eine ist sind und von zu "
    "le la les un une est sont et de des du que "
    "el los las una es son y del"
).split()
# Additional stop words in those languages, skipped when building a chain.
STOP_WORDS = (
    "as at by for from in it on or this with "
    "als auf für im mit nicht sich "
    "au avec dans en par pas pour qui sur "
    "al con lo no para por se su"
).split()
NEAR_DUPLICATE_THRESHOLD = 0.8

_BUCKET_KEYS = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A signature is an anchor plus `chain` following content words, taking every `distance`-th.

    One in `anchor_one_in` content words, selected by hash, also acts as an anchor wherever it occurs.
    """

    anchors: Sequence[str] = tuple(ANCHORS)
    fillers: Sequence[str] = tuple(STOP_WORDS)
    chain: int = 2
    distance: int = 1
    anchor_one_in: int = 12

    def __post_init__(self) -> None:
        if min(self.chain, self.distance, self.anchor_one_in) < 1:
            raise ValueError(
                "The chain length, the distance and anchor_one_in must be at least 1."
            )


def spot_signatures(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's signatures, computed from its `normalized_words`.

    A signature depends only on a few neighboring words, and its chain may be truncated at the end of the text. A null
    text, or one with no words, has only the empty start-of-text signature. All words of a text are held in memory.
    """
    stop_words = [*config.anchors, *config.fillers]

    def hash_chain(anchor: Column, chain_words: Column, start: Column) -> Column:
        offsets = range(
            config.distance - 1, config.chain * config.distance, config.distance
        )
        return xxhash64(
            anchor, *(get(chain_words, start + offset) for offset in offsets)
        )

    def build_signatures(words: Column, content: Column) -> Column:
        # The n-th stop word, at index i, is preceded by i - n content words.
        stop_positions = array_compact(
            transform(words, lambda word, i: when(word.isin(stop_words), i))
        )
        anchored = transform(
            stop_positions,
            lambda i, n: when(
                words[i].isin(*config.anchors), hash_chain(words[i], content, i - n)
            ),
        )
        sampled = transform(
            content,
            lambda word, i: when(
                crc32(word) % config.anchor_one_in == 0,
                hash_chain(word, content, i + 1),
            ),
        )
        return array_compact(
            concat(array(hash_chain(lit(""), content, lit(0))), anchored, sampled)
        )

    def extract_signatures(words: Column) -> Column:
        return bind(
            F.filter(words, lambda word: ~word.isin(stop_words)),
            lambda content: build_signatures(words, content),
        )

    return sort_array(array_distinct(bind(normalized_words(text), extract_signatures)))


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set length.

    Lengths grow by a factor of 1 / `threshold` per partition, so sets two or more partitions apart have a similarity
    below `threshold`.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"The likeness to prune at must lie between 0 and 1, not {threshold}."
        )
    return floor(ln(greatest(length, lit(1))) / (1e-9 - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty.

    Pairs whose partitions or lengths imply a similarity below `threshold` are pruned: they score 0 without being
    compared. A threshold of 0 disables pruning.
    """
    shorter = least(F.size(left), F.size(right))
    longer = greatest(F.size(left), F.size(right))
    is_nonadjacent = (
        length_partition(longer, threshold) - length_partition(shorter, threshold) > 1
        if threshold
        else lit(False)
    )
    union_size = F.size(array_union(left, right))
    jaccard = bind(union_size, lambda size: (shorter + longer - size) / size)
    return (
        when(longer == 0, 1.0)
        .when(is_nonadjacent | (shorter / longer < threshold), 0.0)
        .otherwise(jaccard)
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    threshold: float = 0.0,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Fingerprint several text columns and compute the `jaccard_similarity` of `text_col` to each of `other_cols`.

    Returns three structs: the original `row`, the `fingerprints` as space-separated hexadecimal signatures, and
    the similarities as `likenesses`. The last two are keyed by column name. Identical texts have identical
    fingerprints, and a null text is treated as empty. Rows are processed independently, so duplicate rows get the same
    result. Column names cannot collide, and empty input returns no rows.
    """
    names = (text_col, *other_cols)
    sets = {name: col(f"set_{i}") for i, name in enumerate(names)}
    signatures = (
        spot_signatures(col(name), config).alias(f"set_{i}")
        for i, name in enumerate(names)
    )
    return df.select(struct("*").alias("row"), *signatures).select(
        "row",
        struct(*(_format_signatures(sets[name]).alias(name) for name in names)).alias(
            "fingerprints"
        ),
        struct(
            *(
                jaccard_similarity(sets[text_col], sets[name], threshold).alias(name)
                for name in other_cols
            )
        ).alias("likenesses"),
    )


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component.

    Documents match if their Jaccard similarity is at least `threshold`, with no false negatives. Signature sets are
    deduplicated before the search, and compared only if they share a bucket of the prefix index. Each set is first
    compared with the most representative member of each of its buckets, which clusters a group of near-duplicates at
    linear cost. Sets outside a bucket's largest cluster are then compared with sets in other clusters that could
    still meet the threshold.

    Texts with no words form one cluster. Identical rows count as duplicates, and `class_id` is null only if no member
    has an id. Other columns are ignored, and empty input returns no rows.
    """
    doc_signatures = materialize(
        documents.select(
            document_key(), spot_signatures(col("text"), config).alias("signatures")
        )
    )
    doc_signatures = doc_signatures.withColumn(
        "set", sha2(col("signatures").cast("string"), 256)
    )
    sets = doc_signatures.groupBy("set").agg(
        F.min("document").alias("node"), first("signatures").alias("signatures")
    )
    sets = materialize(sets)
    index = materialize(_build_prefix_index(sets, threshold))

    center_rank = struct(
        (col("place") / col("length")).alias("common_share"), "node", "place", "length"
    )
    center_pairs = with_group_aggregates(
        index, _BUCKET_KEYS, "node", partner=(F.max, center_rank)
    )
    initial_roots = connected_components(
        _verify_candidates(center_pairs, sets, threshold)
    )
    cross_cluster_edges = _verify_candidates(
        _cross_class_candidates(index, initial_roots), sets, threshold
    )
    roots = connected_components(
        cross_cluster_edges.unionByName(
            initial_roots.withColumnRenamed("root", "other")
        )
    )
    clusters = sets.join(roots, "node", "left").select(
        "set", coalesce("root", "node")["doc_id"].alias("class_id")
    )
    members = join_dimension(
        doc_signatures.select("document", "set"),
        clusters,
        ["set"],
        spread_by=["document"],
    )
    return members.select("document.doc_id", "class_id")


def _format_signatures(signatures: Column) -> Column:
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), " ")
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, just enough that any similar set must share one (prefix filtering).

    `place` is a signature's 1-based rank within its set, by descending frequency.
    """
    entries = sets.select(
        "node",
        F.size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = entries.groupBy("signature").count().filter(col("count") > 1)
    entries = join_dimension(
        entries, shared_signatures, ["signature"], spread_by=["node"], how="inner"
    )
    most_frequent_first = Window.partitionBy("node").orderBy(desc("count"), "signature")
    prefixes = entries.withColumn("place", row_number().over(most_frequent_first))
    prefixes = prefixes.filter(col("place") / col("length") >= threshold)
    partition = length_partition(col("length"), threshold)
    return prefixes.drop("count").withColumn(
        "partition", explode(array(partition, partition + 1))
    )


def _cross_class_candidates(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair index entries with each `partner` that is in the same bucket but a different cluster."""
    clustered = join_dimension(
        index, roots, ["node"], spread_by=_BUCKET_KEYS
    ).withColumn("root", coalesce("root", "node"))
    clustered = materialize(clustered)
    buckets = clustered.groupBy(*_BUCKET_KEYS, "root").count().groupBy(*_BUCKET_KEYS)
    stats = buckets.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count("*").alias("classes"),
    )
    members = join_dimension(
        clustered,
        stats.filter(col("classes") > 1),
        _BUCKET_KEYS,
        spread_by=["node"],
        how="inner",
    )
    members = materialize(members)
    minority = members.filter(col("root") != col("largest")).select(
        *_BUCKET_KEYS, struct("*").alias("partner")
    )
    should_compare = (col("root") == col("largest")) | (
        col("root") < col("partner.root")
    )
    return members.join(minority, _BUCKET_KEYS).filter(should_compare)


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return an edge for each candidate pair whose Jaccard similarity is at least `threshold`.

    The overlap of two sets is at most the smaller `place` of their rarest shared signature. This upper bound prunes
    pairs within the join, before their sets are fetched (positional filtering).
    """
    max_overlap = least("place", "partner.place")
    can_match = (
        max_overlap / (col("length") + col("partner.length") - max_overlap) >= threshold
    )
    pairs = candidates.filter(can_match).select(
        "node", col("partner.node").alias("other")
    )
    pairs = id_pairs = materialize(pairs.filter(col("node") != col("other")).distinct())
    for side in ("node", "other"):
        signatures = sets.select(
            col("node").alias(side), col("signatures").alias(f"{side}_signatures")
        )
        pairs = join_dimension(
            pairs,
            signatures,
            [side],
            spread_by=["node", "other"],
            how="inner",
            skewed_like=id_pairs,
        )
    is_match = (
        jaccard_similarity(col("node_signatures"), col("other_signatures"), threshold)
        >= threshold
    )
    return pairs.filter(is_match).select("node", "other")
