"""Bin packing of documents into training sequences with minimal unused capacity.

Chunks of equal length are interchangeable, so the packing is planned on the histogram of lengths.
The histogram has at most ``capacity`` entries regardless of corpus size, and lets any chunk share a
sequence with any other. Spark then ranks the chunks of each length and joins them to the planned
placements for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import document_id, map_batches, text_bytes
from tallymill.llm.shuffling import with_shuffled_offsets
from tallymill.llm.tokenizing import TextEncoder, token_bytes
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ranking import with_position
from tallymill.storage import stored

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int, order: Column | None = None
) -> DataFrame:
    """Tokenize the documents and split those longer than ``capacity`` into chunks of that size.

    Each chunk has its index (``piece``), its ``start`` in the document, its ``length``, its ``ids``
    as little-endian unsigned 32-bit integers, and its row's ``order`` if one is given. An empty
    text produces one chunk with only the end token, and duplicate rows produce duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    passthrough = [] if order is None else [order.alias("order")]
    texts = docs.select(document_id(), text_bytes().alias("text"), *passthrough)
    schema = ", ".join([_CHUNKS_SCHEMA, *map(" ".join, texts.dtypes[2:])])
    return map_batches(texts, partial(_chunk_batches, encoder, capacity), schema)


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, with no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns are passed through, but any existing ``sequence_id`` and ``offset`` are replaced.
    ``seed`` determines the placement of chunks of equal length.
    """
    input_df = chunks.drop("sequence_id", "offset")
    rows = input_df.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    assigned = _assign_to_combinations(
        stored(rows, "pieces"), ["doc_id", "piece"], capacity, seed
    )
    return assigned.select("row.*", *_placement_for_rank("rank"))


def pack_in_order(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Pack into as many sequences as `pack_chunks`, numbered to follow the chunks' ``order``.

    Each combination of lengths fills its first sequence with its earliest chunks, and so on.
    Sequences are then numbered by the token-weighted mean rank of their chunks. The more sequences
    a combination has, the closer a chunk stays to its requested position. Nulls sort first, and
    ties are broken by id. The ``order`` column is dropped, and the other passthrough columns are
    shuffled only once.
    """
    input_df = chunks.drop("sequence_id", "offset")
    payload = F.struct("*").dropFields("order").alias("row")
    row_id = F.monotonically_increasing_id().alias("number")
    rows = stored(
        input_df.select("order", "doc_id", "piece", row_id, "length", payload), "pieces"
    )
    ranked = with_position(
        rows.drop("row"), ["order", "doc_id", "piece", "number"]
    ).select("number", "length", F.col("position").alias("turn"))
    assigned = _assign_to_combinations(ranked, ["turn"], capacity, seed)
    packed = with_position(assigned, ["turn"], ["first_sequence", "length"]).select(
        "number", "length", "turn", *_placement_for_rank("position - 1")
    )
    mean_rank = (F.sum(F.col("turn") * F.col("length")) / F.sum("length")).alias("turn")
    sequences = with_position(
        packed.groupBy("sequence_id").agg(mean_rank), ["turn", "sequence_id"]
    )
    return rows.join(packed.join(sequences, "sequence_id"), "number").select(
        "row.*", (F.col("position") - 1).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks' ``ids`` into one row per sequence, with document ids and offsets.

    The rows are sorted by ``sequence_id``, as are any files written from them.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.repartitionByRange("sequence_id")
        .groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .sortWithinPartitions("sequence_id")
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (combination of lengths, bin count) pairs that together cover the histogram.

    Each bin starts with the longest remaining chunk and uses the combination with minimum slack.
    That combination stays the best choice until one of its lengths runs out, so it is repeated.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = _find_best_fit_combination(
            remaining, capacity - longest
        ) + Counter([longest])
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def _find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset, where bit n is set if the chunks so far can sum to n.

    Long chunks are tried first and the search stops at an exact fit, which saves short chunks for
    gaps that nothing else can fill.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in _split_counts_binary(available, capacity):
        steps.append((length, count, sums))
        sums |= (sums << length * count) & capacity_mask
        if sums >> capacity:
            break
    total = sums.bit_length() - 1
    combination = Counter()
    for length, count, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            combination[length] += count
            total -= length * count
    return combination


def _split_counts_binary(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4, ... that can sum to any count."""
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count > 0:
            yield length, min(group_size, count)
            count = count - group_size
            group_size = 2 * group_size


def _assign_to_combinations(
    df: DataFrame, key_columns: list[str], capacity: int, seed: int
) -> DataFrame:
    """Plan the packing and add each row's combination and ``rank`` per combination and length."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = df.sparkSession.createDataFrame(_plan_placements(histogram, capacity))
    return (
        with_shuffled_offsets(df, ["length"], key_columns, F.lit(1), seed)
        .join(broadcast_if_small(placements), "length")
        .filter("before >= first_rank AND before < end_rank")
        .withColumn("rank", F.col("before") - F.col("first_rank"))
        .drop("before", "total", "first_rank", "end_rank")
    )


def _placement_for_rank(rank_expr: str) -> list[Column]:
    return [
        F.expr(f"first_sequence + ({rank_expr}) div per_sequence AS sequence_id"),
        F.expr(f"first_offset + ({rank_expr}) % per_sequence * length AS offset"),
    ]


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table that maps rank ranges to sequences for each combination and length."""
    rows, ranks, sequence = [], Counter(), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            row = (
                length,
                ranks[length],
                ranks[length] + n_bins * count,
                count,
                sequence,
                offset,
            )
            rows.append(dict(zip(_PLACEMENT_COLUMNS, row)))
            ranks[length] += n_bins * count
            offset += length * count
        sequence += n_bins
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def _chunk_batches(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tokens, doc_offsets in encoder.encode(batches):
        counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - (np.cumsum(counts) - counts)[doc_indices]
        )
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(tokens)
        )
        passthrough = dict(zip(rows.column_names, rows.take(doc_indices).columns))
        yield pa.record_batch(
            {
                "doc_id": passthrough.pop("doc_id"),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": token_bytes(tokens, chunk_offsets),
                **passthrough,
            }
        )
