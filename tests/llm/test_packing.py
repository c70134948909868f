import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.documents import write_order_key
from tallymill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_in_order,
    pack_chunks,
    plan_bins,
)
from tallymill.llm.tokenizing import TextEncoder
from tallymill.session import spark_settings
from tests.compare import assert_rows
from tests.llm.conftest import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)

TOKENIZER = "word_bpe_49k.json"


def collect_validated_sequences(chunks: list, capacity: int) -> dict[int, list]:
    """Group chunks by sequence in offset order; assert they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and end <= capacity
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_includes_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = [
                longest + sum(subset)
                for n in range(11)
                for subset in combinations(others, n)
            ]
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_plan_bins_outperforms_greedy_packing():
    assert list(plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**10 // (length + 200)) for length in range(1, 2049)
    }
    plan = list(plan_bins(histogram, 2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(plan) < 3 * 2048
        and sum(num_bins for _, num_bins in plan) < 1.0001 * total_tokens / 2048
    )


def test_sequences_contain_every_token_exactly_once(documents):
    boundary_rows = [(50, "a " * 255), (51, "a " * 256)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *[(100 + n, generate_text(n, n % 70)) for n in range(300)],
    ]
    encoder = TextEncoder.from_file(tokenizer_file(TOKENIZER), 0, reuse_words=True)
    chunks = chunk_documents(documents(rows), encoder, 256)
    conflicting_columns = {
        name: F.lit("extra") for name in ("offset", "row", "before", "first_rank")
    }
    packed_df = pack_chunks(chunks.withColumns(conflicting_columns), 256)
    packed_rows = packed_df.collect()
    assert_rows(
        [
            (*row[:4], np.frombuffer(row.ids, "<u4").tolist(), row.before)
            for row in packed_rows
        ],
        [
            (
                row[0],
                start // 256,
                start,
                len(ids[start : start + 256]),
                ids[start : start + 256],
                "extra",
            )
            for row, ids in zip(
                rows, reference_token_ids(TOKENIZER, [row[1] for row in rows])
            )
            for start in range(0, len(ids), 256)
        ],
    )
    sequences = collect_validated_sequences(packed_rows, 256)
    assert sorted(sequences) == list(range(len(sequences)))
    assert 256 * len(sequences) - sum(row.length for row in packed_rows) < 2 * 256
    assert_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids", "doc_ids"),
        [
            (
                sequence_id,
                b"".join(chunk.ids for chunk in sequence),
                [chunk.doc_id for chunk in sequence],
            )
            for sequence_id, sequence in sequences.items()
        ],
    )


def test_pack_in_order_approximately_preserves_order_without_extra_sequences(table):
    rng = random.Random(3)
    lengths = [rng.randint(1, 16) for _ in range(20_000)]
    rows = [(n, 0, length, -n) for n, length in enumerate(lengths)]
    chunks = table("doc_id bigint, piece int, length bigint, order bigint", rows)
    packed_rows = pack_in_order(chunks.repartition(3), 16).collect()
    assert sorted(row[:3] for row in packed_rows) == [row[:3] for row in rows]
    num_sequences = sum(num_bins for _, num_bins in plan_bins(Counter(lengths), 16))
    assert sorted(collect_validated_sequences(packed_rows, 16)) == list(
        range(num_sequences)
    )
    displacements = [
        abs(row.sequence_id / num_sequences - (1 - row.doc_id / len(rows)))
        for row in packed_rows
    ]
    assert np.mean(displacements) < 0.02
    assert_rows(pack_in_order(chunks.repartition(5), 16), list(map(tuple, packed_rows)))


def test_pack_in_order_handles_nulls_ties_and_duplicates(table):
    ordered_rows = [
        (7, 0, 4, None),
        (None, 0, 4, 1),
        (2, 0, 4, 1),
        (2, 0, 4, 1),
        (2, 1, 4, 1),
    ]
    chunks = table(
        "doc_id bigint, piece int, length bigint, order bigint", ordered_rows[::-1]
    )
    conflicting_columns = {
        name: F.lit("extra") for name in ("offset", "number", "turn", "position", "row")
    }
    assert_rows(
        pack_in_order(chunks.withColumns(conflicting_columns), 4),
        [
            (*row[:3], *["extra"] * 4, sequence_id, 0)
            for sequence_id, row in enumerate(ordered_rows)
        ],
    )


def test_write_order_key_restores_order_across_files_and_splits(spark, tmp_path):
    df = spark.range(0, 3000, 1, 3).withColumn(
        "text", F.expr("repeat(sha2(hex(id), 256), id)")
    )
    options = {"maxRecordsPerFile": 400, "parquet.block.size": 2**16}
    df.write.options(**options).parquet(output_dir := str(tmp_path / "sorted"))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 2**19}):
        rows = spark.read.parquet(output_dir).select(write_order_key(), "id").collect()
    assert (
        [row.id for row in rows]
        != [row.id for row in sorted(rows)]
        == list(range(3000))
    )


def test_rejects_chunks_with_oversized_or_null_length(table):
    chunks = table(
        "doc_id bigint, piece int, length bigint", [(1, 0, 11), (2, 0, None), (3, 0, 4)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks, 10)
