"""Near-duplicate clustering of SimHash fingerprints, bucketed by Golay-code keys and verified by Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.llm import arrays, golay
from shelfcast.llm.corpus import join_annotations, document_key
from shelfcast.llm.grouping import (
    connected_components,
    shuffle_partitions,
    with_group_aggregates,
)
from shelfcast.llm.shipping import ship_package
from shelfcast.operators.skew import join_dimension
from shelfcast.runtime import materialize

SHINGLE_WORDS = 4
HASH_SEED = 42
TILE_ROWS = 2048

_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_TILE = 32
_LINK_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is 1 if it is set in the XXH64 of over half the text's shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle is counted.
    A text shorter than a shingle is treated as one shingle. A null text, or one with no words, hashes to 0.
    """
    ship_package()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in arrays.to_utf8_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most `max_distance`, with no false negatives. Fingerprints are
    deduplicated before the search, buckets larger than about `tile_rows` are split into tiles, and tasks emit spanning
    trees instead of pairs, so large duplicate clusters cause neither task skew nor quadratic output.

    Null and empty texts have fingerprint 0 and are matched normally. Identical rows count as duplicates. Rows with
    a null id are also matched, and `component_id` is null only if no member has an id. Other columns are ignored,
    and empty input returns no rows. Each task holds all the words of one text in memory at a time.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    canonical = _select_canonical_documents(fingerprints, max_distance, tile_rows).drop(
        "first"
    )
    clusters = join_dimension(
        fingerprints, canonical, ["fingerprint"], spread_by=["document"]
    )
    return clusters.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `near_duplicate_classes` cluster, preserving all columns."""
    canonical = _select_canonical_documents(
        _compute_fingerprints(documents, shingle_words), max_distance, TILE_ROWS
    )
    canonical = canonical.filter(col("first") == col("keeper")).select(
        col("keeper").alias("document")
    )
    return (
        join_annotations(documents, canonical, "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`node`, `other`) spanning each connected component of the distinct fingerprints.

    Two fingerprints are adjacent if their Hamming distance is at most `max_distance`.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys guarantee distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}."
        )
    ship_package()
    # Estimate bucket sizes from a sample of the fingerprints. The estimates affect load balancing, not the result.
    sample_modulus = max(1, tile_rows // _PROBES_PER_TILE)
    sample = _explode_golay_keys(
        fingerprints.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
    )
    hot_keys = (
        sample.groupBy("key")
        .agg(ceil(count("*") * sample_modulus / tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints), "fingerprint"
    )
    keyed = join_dimension(
        _explode_golay_keys(repartitioned),
        hot_keys,
        ["key"],
        spread_by=["fingerprint"],
        skewed_like=sample,
    )

    num_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("key", "fingerprint"), num_salts)
    partner_salt = col("partner")
    tiled = keyed.withColumn(
        "partner", explode(sequence(lit(0), num_salts - 1))
    ).select(
        xxhash64("key", least(salt, partner_salt), greatest(salt, partner_salt)).alias(
            "tile"
        ),
        "fingerprint",
    )
    tiles = tiled.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        lambda batches: _link_tiles(batches, max_distance), "node long, other long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    return materialize(
        documents.select(
            document_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )


def _select_canonical_documents(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key (`first`) and its cluster's (`keeper`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance, tile_rows)
    )
    clustered = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    return with_group_aggregates(
        clustered, ["root"], "fingerprint", keeper=(F.min, col("first"))
    ).drop("root")


def _explode_golay_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(golay.fuzzy_keys(batch["fingerprint"].to_numpy())),
                ["fingerprint", "key"],
            )

    return fingerprints.mapInArrow(generate_keys, "fingerprint long, key long")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile. The last tile is buffered because it may continue in the next batch."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_tile_start >= _LINK_BATCH_SIZE:
            yield _spanning_trees(*buffer[:, :last_tile_start], max_distance)
            buffer = buffer[:, last_tile_start:]
    yield _spanning_trees(*buffer, max_distance)


def _spanning_trees(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile and link each fingerprint to the smallest one in its connected component."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    starts, sizes = arrays.find_runs(tiles)
    tile_ends = (starts + sizes).repeat(sizes)
    rows = np.arange(len(tiles))
    for gap in range(1, sizes.max(initial=0)):
        rows = rows[rows + gap < tile_ends[rows]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        edges = np.stack([nodes[matches], nodes[matches + gap]])
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
    has_parent = roots != np.arange(len(values))
    return pa.record_batch(
        {"node": values[has_parent], "other": values[roots[has_parent]]}
    )
