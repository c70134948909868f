"""Near-duplicate embedding detection using an exact cosine join over low-dimensional subspaces.

Unit vectors with cosine similarity at least t lie within squared distance 2 - 2t. If their
coordinates are split into blocks, at least one block contributes no more than its proportional
share of that distance. A range join in every block therefore finds all similar pairs, and each
candidate is then verified against the full vectors. A random rotation is applied first to spread
the variance evenly across the blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tallymill.functions.columns import column
from tallymill.functions.numbers import zero_if_null
from tallymill.llm.components import UnionFind, connected_components
from tallymill.llm.documents import map_batches
from tallymill.operators.joins import broadcast_if_small, join_lookup
from tallymill.sinks.warehouse import empty_table
from tallymill.storage import stored

# Rotated coordinates are quantized to this many steps per unit. Sums of such small integers are
# exact in single precision, so all tasks agree on the first block in which a pair is in range.
_STEPS = 1024
# Vectors and the rotation are first quantized to this resolution. Their products are then exact in
# double precision in any order, so tasks can recompute identical coordinates without shuffling them.
_FINE_STEPS = 2**18
_SAMPLE_ROWS = 2048
_TILE_SIZE = 512
_CELL_ASSIGNMENTS_SCHEMA = (
    "places array<struct<block: long, cell: long, home: boolean>>"
)
_EDGES_SCHEMA = "vector_id long, links long, root long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 8,
    cell_rows: int = 2**13,
    seed: int = 0,
) -> DataFrame:
    """Return each row's match count (``n_links``) and the smallest id in its connected component.

    Rows match if their cosine similarity, in double precision, is at least ``threshold``. Vectors
    that are null, empty, zero or contain a null or non-finite value never match, nor do vectors of
    different lengths. Duplicate rows match each other. A null id is the smallest only if its
    component has no other id. The last three arguments affect performance, never the result.
    """
    if not 0 < threshold <= 1 or block_size < 1 or cell_rows < 1:
        raise ValueError(
            "threshold must lie in (0, 1]; block_size and cell_rows must be positive"
        )
    rows = _nullify_invalid_vectors(vectors, id_column, vector_column)
    distinct = stored(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("smallest_id"), F.count("*").alias("copies"))
        .withColumns(
            {"vector_id": F.monotonically_increasing_id(), "size": F.size("vector")}
        ),
        "vectors",
    )
    edge_dfs = [empty_table(vectors.sparkSession, _EDGES_SCHEMA)]
    for dim, count in distinct.groupBy("size").count().filter("count > 1").collect():
        same_dim_df = distinct.filter(F.col("size") == dim).select(
            "vector_id", "copies", "vector"
        )
        grid = _Grid.fit(
            same_dim_df, threshold, block_size, math.ceil(count / cell_rows), seed
        )
        edge_dfs.append(_join_within_cells(same_dim_df, grid, 4 * cell_rows))
    summary = _summarize_edges(
        distinct, stored(reduce(DataFrame.union, edge_dfs), "links")
    )
    component = F.coalesce("component_id", "vec_id")
    return join_lookup(
        rows.select("vec_id", _vector_digest()), summary, ["digest"]
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _Grid:
    """A rotation matrix and the cell boundaries for each block and axis."""

    threshold: float
    rotation: np.ndarray
    borders: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        threshold: float,
        block_size: int,
        min_cells: int,
        seed: int,
    ):
        """Partition each block into at least ``min_cells`` cells using sample quantiles."""
        sample = (
            vectors.select("vector").orderBy(F.xxhash64("vector")).limit(_SAMPLE_ROWS)
        )
        sample = _normalize_vectors(sample.toArrow()["vector"].combine_chunks())
        n_blocks = math.ceil(sample.shape[1] / block_size)
        gaussian = np.random.default_rng(seed).normal(
            size=(n_blocks * block_size, sample.shape[1])
        )
        rotation = np.rint(np.linalg.qr(gaussian).Q.T * _FINE_STEPS) * (
            _STEPS / _FINE_STEPS
        )
        projections = (sample @ rotation).T.reshape(n_blocks, block_size, -1)
        bits_per_axis = np.bincount(
            np.arange((min_cells - 1).bit_length()) % block_size
        )
        borders = [
            [
                np.quantile(axis, np.arange(1, 2**n) / 2**n)
                for axis, n in zip(block, bits_per_axis)
            ]
            for block in projections
        ]
        return cls(threshold, rotation, borders)

    @property
    def budget(self) -> int:
        """The squared distance limit per block, widened by the worst-case rounding error."""
        n_blocks, (dim, padded_dim) = len(self.borders), self.rotation.shape
        radius = math.sqrt((2 - 2 * self.threshold) / n_blocks) * _STEPS
        error_per_axis = 1 + 5 * math.sqrt(dim) * _STEPS / _FINE_STEPS
        return (
            math.ceil((radius + math.sqrt(padded_dim / n_blocks) * error_per_axis) ** 2)
            + 1
        )

    def coordinates(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the rotated, normalized and quantized vectors, indexed by row, block and axis."""
        quantized = np.rint(_scale_vectors(vectors) * _FINE_STEPS)
        coords = np.rint(
            quantized
            @ self.rotation
            / np.sqrt((quantized**2).sum(axis=1, keepdims=True))
        )
        return coords.astype(np.float32).reshape(len(vectors), len(self.borders), -1)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``places`` column with each vector's cell assignments in all blocks."""
        for batch in batches:
            for start in range(0, len(batch), _TILE_SIZE):
                tile = batch.slice(start, _TILE_SIZE)
                blocks = enumerate(self.coordinates(tile["vector"]).swapaxes(0, 1))
                cells = pa.concat_batches(
                    [self._cells(*block) for block in blocks]
                ).sort_by("row")
                offsets = np.searchsorted(cells["row"], np.arange(len(tile) + 1))
                cells = cells.drop_columns("row").to_struct_array()
                yield tile.append_column(
                    "places", pa.ListArray.from_arrays(offsets, cells)
                )

    def _cells(self, block: int, coords: np.ndarray) -> pa.RecordBatch:
        """Assign each row to its home cell and to all higher-numbered cells within range.

        A pair is compared in the higher-numbered of its two home cells.
        """
        rows = np.arange(len(coords))
        homes = np.zeros_like(rows)
        cells = np.zeros_like(rows)
        sq_dist = np.zeros(len(rows))
        for values, borders in zip(coords.T, self.borders[block]):
            bin_edges = np.r_[-np.inf, borders, np.inf]
            coord = values[rows, None]
            sq_dist = (
                sq_dist[:, None]
                + (coord - coord.clip(bin_edges[:-1], bin_edges[1:])) ** 2
            )
            in_range_idx, bin_idx = np.nonzero(sq_dist < self.budget + 0.5)
            rows = rows[in_range_idx]
            sq_dist = sq_dist[in_range_idx, bin_idx]
            cells = cells[in_range_idx] * len(bin_edges) + bin_idx
            homes = homes * len(bin_edges) + np.searchsorted(borders, values)
        data = {"row": rows, "block": np.full_like(rows, block), "cell": cells}
        return pa.record_batch(data | {"home": cells == homes[rows]}).filter(
            cells >= homes[rows]
        )


def _nullify_invalid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ids and vectors, replacing vectors that have no defined direction with null."""
    data_type = vectors.select(column(vector_column)).schema[0].dataType
    is_float32 = (
        isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    )
    vector = column(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    return vectors.select(
        column(id_column).cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of ``vector`` for use as a join key."""
    return F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("digest")


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_within_cells(vectors: DataFrame, grid: _Grid, chunk_rows: int) -> DataFrame:
    """Join each cell's home vectors (build side) with all its members (probe side).

    To handle skew, both sides of a large cell are split into chunks of about ``chunk_rows``, and
    every pair of chunks is processed as a separate group.
    """
    assigned = map_batches(
        vectors, grid.place, f"{vectors.schema.toDDL()}, {_CELL_ASSIGNMENTS_SCHEMA}"
    )
    members = assigned.select("vector_id", "copies", "vector", F.inline("places"))
    cells = members.groupBy("block", "cell").agg(
        F.ceil(F.count_if("home") / chunk_rows).alias("host_chunks"),
        F.ceil(F.count("*") / chunk_rows).alias("probe_chunks"),
    )
    n_build = F.col("host_chunks")
    n_probe = F.col("probe_chunks")
    salt = F.xxhash64("vector_id")
    build_chunk = F.pmod(salt, n_build)
    probe_chunk = F.pmod(salt, n_probe)

    def chunk_indices(count: Column) -> Column:
        return F.sequence(F.lit(0), count - 1)

    def join_group(group: pa.Table) -> pa.Table:
        return _join_group(group, grid)

    probe_groups = F.transform(
        chunk_indices(n_build), lambda i: i * n_probe + probe_chunk
    )
    build_groups = F.transform(
        chunk_indices(n_probe), lambda i: build_chunk * n_probe + i
    )
    groups = F.when(F.col("home"), F.array_union(probe_groups, build_groups)).otherwise(
        probe_groups
    )
    return (
        members.join(broadcast_if_small(cells.filter(n_build > 0)), ["block", "cell"])
        .withColumn("group", F.explode(groups))
        .withColumn(
            "hosts", F.col("home") & (F.floor(F.col("group") / n_probe) == build_chunk)
        )
        .withColumn("probes", F.col("group") % n_probe == probe_chunk)
        .drop("host_chunks", "probe_chunks")
        .groupBy("block", "cell", "group")
        .applyInArrow(join_group, _EDGES_SCHEMA)
    )


def _join_group(group: pa.Table, grid: _Grid) -> pa.Table:
    """Return the edge count and union-find root of each matched vector in the group.

    A pair is counted only in the first block in which it is within range.
    """
    block = group["block"][0].as_py()
    ids = group["vector_id"].to_numpy()
    copies = group["copies"].to_numpy()
    is_replica = ~group["home"].to_numpy()
    vectors = group["vector"].combine_chunks()
    unit_vectors = _normalize_vectors(vectors)
    coords = grid.coordinates(vectors)
    norm_terms = ((coords**2).sum(axis=2) - grid.budget / 2) / 2

    def in_range(left: np.ndarray, right: np.ndarray, block_idx: int) -> np.ndarray:
        products = coords[left, block_idx] @ coords[right, block_idx].T
        products -= norm_terms[right, block_idx]
        return products >= norm_terms[left, block_idx, None]

    degrees = np.zeros(len(ids), np.int64)
    forest = UnionFind(len(ids))
    for build in _split_into_tiles(group["hosts"]):
        for probe in _split_into_tiles(group["probes"]):
            left, right, pairs = _drop_empty_rows_and_columns(
                build, probe, in_range(build, probe, block)
            )
            dedup_mask = is_replica[right] | (ids[right] < ids[left, None])
            left, right, pairs = _drop_empty_rows_and_columns(
                left, right, pairs & dedup_mask
            )
            verified = unit_vectors[left] @ unit_vectors[right].T >= grid.threshold
            left, right, pairs = _drop_empty_rows_and_columns(
                left, right, pairs & verified
            )
            if pairs.size:
                for earlier_block in range(block):
                    pairs &= ~in_range(left, right, earlier_block)
                degrees[left] += pairs @ copies[right]
                degrees[right] += copies[left] @ pairs
                rows, columns = np.nonzero(pairs)
                forest.link(left[rows], right[columns])
    return pa.table(
        {"vector_id": ids, "links": degrees, "root": ids[forest.roots]}
    ).filter(degrees > 0)


def _split_into_tiles(mask: pa.ChunkedArray) -> list[np.ndarray]:
    rows = np.flatnonzero(mask.to_numpy())
    return [
        rows[start : start + _TILE_SIZE] for start in range(0, len(rows), _TILE_SIZE)
    ]


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop all-false rows and columns from a pair matrix and its index arrays."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return left[row_mask], right[column_mask], pairs[row_mask][:, column_mask]


def _summarize_edges(distinct: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct vector's degree, including exact duplicates, and its component id."""
    degrees = edges.groupBy("vector_id").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("vector_id", "root")).toDF(
        "vector_id", "group"
    )
    matched = (
        degrees.join(components, "vector_id", "left")
        .join(distinct.select("vector_id", "smallest_id"), "vector_id")
        .withColumn("group", F.coalesce("group", "vector_id"))
    )
    labels = matched.groupBy("group").agg(F.min("smallest_id").alias("component_id"))
    matched = join_lookup(matched, labels, ["group"]).select(
        "vector_id", "links", "component_id"
    )
    digests = distinct.select("vector_id", "copies", "smallest_id", _vector_digest())
    return digests.join(matched, "vector_id", "left").select(
        "digest",
        (zero_if_null("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "smallest_id").alias("component_id"),
    )
