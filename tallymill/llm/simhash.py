"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as is
the sum of those differences over their halves, quarters or bytes. Distinct fingerprints are sorted
by popcounts and split into tiles. A tile pair is compared, using XOR and popcount, only if its
popcount ranges allow a match. Pruning applies first to the tiles that Spark distributes across
tasks, then to the subtiles within them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.components import UnionFind, connected_components
from tallymill.llm.documents import (
    document_key,
    filter_documents_by_key,
    map_batches,
    text_bytes,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import with_position
from tallymill.session import ship_package, get_shuffle_partitions
from tallymill.storage import stored

_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1
_SUBTILE_SIZE = 256

# Bitmasks for the full fingerprint, its two halves, four quarters and eight bytes. Each level
# indexes the masks that together cover all 64 bits.
_MASKS = np.array(
    [
        (2**width - 1) << shift
        for width in (64, 32, 16, 8)
        for shift in range(0, 64, width)
    ],
    np.uint64,
)
_MASK_LEVELS = (range(0, 1), range(1, 3), range(3, 7), range(7, 15))


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    ship_package(SparkSession.active())

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 2**15
) -> DataFrame:
    """Return each row's ``fingerprint`` and the smallest id in its group as ``component_id``.

    Groups are connected components of fingerprints within Hamming distance ``radius``. ``kept``
    flags the document with the smallest key in each group, including its duplicate rows. A null id
    is chosen only if the group has no non-null id.
    """
    fingerprints = docs.select(
        document_key(), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    groups = group_fingerprints(fingerprints, radius, tile_rows)
    members = join_lookup(fingerprints, groups, ["fingerprint"]).select(
        "key", "fingerprint", F.coalesce("group", "fingerprint").alias("group")
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    representatives = members.groupBy("group").agg(min_key.alias("leader"))
    return join_lookup(members, representatives, ["group"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns."""
    return filter_documents_by_key(
        docs, find_near_duplicate_groups(docs, shingle_words, radius).filter("kept")
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Map each ``fingerprint`` to the smallest one in its connected component, as ``group``.

    The smallest fingerprint itself is omitted. Each task holds two tiles at a time, each with at
    most ``tile_rows`` distinct fingerprints.
    """
    if radius < 0 or tile_rows < 1:
        raise ValueError("radius must not be negative, and tile_rows must be positive")
    tiles = stored(
        _build_tiles(fingerprints.select("fingerprint").distinct(), tile_rows), "tiles"
    )
    pairs = _find_candidate_tile_pairs(tiles, radius)
    # The joins replicate tiles, so the partition count must not be based on the small input size.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    for side in ("left", "right"):
        members = tiles.select(
            F.col("tile").alias(side), F.col("members").alias(f"{side}_members")
        )
        pairs = pairs.repartition(num_partitions, side).join(members, side)
    pairs = pairs.repartition(num_partitions, "left", "right")
    edges = map_batches(
        pairs, partial(_compare_tiles, radius), "fingerprint long, root long"
    )
    return connected_components(stored(edges, "links")).toDF("fingerprint", "group")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_tiles(distinct_fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Group fingerprints of equal popcount into tiles, with min and max popcounts per mask."""
    masks = _MASKS.view(np.int64).tolist()
    popcounts = [F.bit_count(F.col("fingerprint").bitwiseAND(mask)) for mask in masks]
    ranked = with_position(
        distinct_fingerprints.withColumn("population", popcounts[0]),
        [*popcounts[1::2], "fingerprint"],
        ["population"],
    )
    tile_index = F.expr(f"(position - 1) div {tile_rows:d}").alias("number")
    return ranked.groupBy(F.struct("population", tile_index).alias("tile")).agg(
        F.array(*map(F.min, popcounts)).alias("low"),
        F.array(*map(F.max, popcounts)).alias("high"),
        F.collect_list("fingerprint").alias("members"),
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique (``left``, ``right``) tile pairs that could contain a match."""
    ranges = tiles.drop("members")
    popcount = F.col("tile.population")
    left = ranges.withColumn(
        "wanted", F.explode(F.sequence(popcount, popcount + radius))
    )

    def popcount_gap(i: int) -> Column:
        return F.expr(
            f"greatest(a.low[{i}] - b.high[{i}], b.low[{i}] - a.high[{i}], 0)"
        )

    return (
        left.alias("a")
        .join(
            ranges.alias("b"),
            F.expr("a.wanted = b.tile.population AND a.tile <= b.tile"),
        )
        .filter(
            F.greatest(*[sum(map(popcount_gap, level)) for level in _MASK_LEVELS])
            <= radius
        )
        .select(F.col("a.tile").alias("left"), F.col("b.tile").alias("right"))
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left_members"], batch["right_members"]):
            yield _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )


def _build_subtiles(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members sorted by popcounts, and each subtile's min and max popcounts."""
    members = members.view(np.uint64)
    popcounts = np.bitwise_count(members[:, None] & _MASKS).astype(np.int8)
    order = np.lexsort([members, *popcounts.T[1::2][::-1]])
    popcounts = popcounts[order]
    starts = np.arange(0, len(members), _SUBTILE_SIZE)
    return (
        members[order],
        np.minimum.reduceat(popcounts, starts),
        np.maximum.reduceat(popcounts, starts),
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    left, left_low, left_high = _build_subtiles(left)
    right, right_low, right_high = _build_subtiles(right)
    gaps = np.maximum(
        left_low[:, None] - right_high, right_low - left_high[:, None]
    ).clip(0)
    is_candidate = np.all(
        [gaps[..., level].sum(axis=-1) <= radius for level in _MASK_LEVELS], axis=0
    )
    if np.array_equal(left, right):
        members = left
        is_candidate = np.triu(is_candidate)
    else:
        members = np.concatenate([left, right])
    union_find = UnionFind(len(members))
    right_start = len(members) - len(right)
    for i, j in np.argwhere(is_candidate) * _SUBTILE_SIZE:
        distances = np.bitwise_count(
            left[i : i + _SUBTILE_SIZE, None] ^ right[j : j + _SUBTILE_SIZE]
        )
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            union_find.link(i + rows, right_start + j + columns)
    members = members.view(np.int64)
    roots = members[union_find.roots]
    is_non_root = members != roots
    return pa.record_batch(
        {"fingerprint": members[is_non_root], "root": roots[is_non_root]}
    )
