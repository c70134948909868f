import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.embedding_dedup import find_near_duplicate_vectors
from tests.compare import assert_rows
from tests.llm.conftest import brute_force_components

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels = brute_force_components(len(unit_vectors), lambda a, b: adjacency[a, b])
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "size, threshold, options",
    [
        (64, 0.95, {}),
        (64, 0.95, {"cell_rows": 30}),
        (7, 0.97, {"cell_rows": 12, "block_size": 2}),
    ],
)
def test_near_duplicates_match_brute_force(table, size, threshold, options):
    rng = np.random.default_rng(size)
    seeds = rng.normal(size=(250, size))
    near_threshold = seeds + rng.normal(size=seeds.shape) * math.tan(
        math.acos(threshold)
    )
    dense_cluster = seeds[0] + rng.normal(size=(250, size)) * 0.001
    vectors = rng.permutation(
        np.vstack([seeds, near_threshold, dense_cluster, seeds[:9], seeds[:9] * 7])
    )
    df = table(VECTOR_SCHEMA, list(enumerate(vectors.tolist()))).repartition(3)
    assert_rows(
        find_near_duplicate_vectors(df, threshold, **options),
        brute_force_duplicates(vectors, threshold),
    )


def test_zero_and_invalid_vectors_have_no_matches(table):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2, 2]),
    ]
    unmatched = [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, None)]
    df = table(VECTOR_SCHEMA, [*enumerate(invalid), *valid, *unmatched])
    conflicting_df = df.withColumns(
        {name: F.lit(1) for name in ("vector", "n_links", "size", "kept")}
    )
    assert_rows(
        find_near_duplicate_vectors(conflicting_df),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 22, 23, None)]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid],
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_differing_only_by_signed_zero_are_duplicates(table, kind):
    df = table(VECTOR_SCHEMA, [(1, [-0.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, -0.0])])
    result = find_near_duplicate_vectors(
        df.withColumn("embedding", df[1].cast(f"array<{kind}>"))
    )
    assert_rows(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])
