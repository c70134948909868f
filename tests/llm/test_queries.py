"""Tests for the predefined queries and the pipeline on typical, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.catalog import get_expected_sql
from tallymill.llm import queries
from tallymill.storage import stored
from tests.awkward_tables import make_arrow_table
from tests.compare import assert_rows, assert_same_table
from tests.llm.conftest import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)
from tests.llm.test_embedding_dedup import VECTOR_SCHEMA, brute_force_duplicates
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_quality import LABEL_SCHEMA
from tests.llm.test_secret_scan import sure_spans
from tests.llm.test_simhash import reference_simhash
from tests.test_plans import get_query_plan

NATIVE_QUERIES = [queries.exact_duplicates, queries.secret_spans, queries.source_mix]
NON_NATIVE_QUERIES = [
    queries.quality_scores,
    queries.stratified_shards,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.repeated_line_runs,
    queries.token_dataset,
    queries.packed_sequences,
]


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist())))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture
def no_rows(tmp_path) -> str:
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": VECTOR_SCHEMA,
    }.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_empty_tables_give_empty_results(spark, no_rows):
    jobs = [corpus_pipeline.run, *NATIVE_QUERIES, *NON_NATIVE_QUERIES]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, no_rows).collect(), jobs))


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_avoid_python_udfs_and_cross_joins(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_expected_sql(queries.exact_duplicates)).to_arrow_table()
    assert_same_table(queries.exact_duplicates(spark, sample_dir), expected)


def test_secret_counts_and_digests(spark, sample_dir, texts):
    expected = []
    for doc_id, spans in zip(texts, map(sure_spans, texts.values())):
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    assert_rows(queries.secret_spans(spark, sample_dir).drop("spans"), expected)


def test_quality_is_accurate_and_calibrated_on_held_out_labels(spark, large_sample_dir):
    labels = read_column_by_id(large_sample_dir, "labels", "quality")
    scored = queries.quality_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    holdout_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    positives, negatives = (
        [row.predicted for row in holdout_rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert np.mean(positives) > 0.99 and np.mean(negatives) < 0.15
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in holdout_rows]) < 0.02
    )


def test_shards_include_every_document(spark, sample_dir, texts):
    shards = queries.stratified_shards(spark, sample_dir)
    assert_rows(
        shards.select("doc_id", "size", "text_crc32"),
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )


def test_embedding_duplicates_match_brute_force(spark, sample_dir):
    vectors = np.array(
        list(read_column_by_id(sample_dir, "embeddings", "embedding").values())
    )
    assert_rows(
        queries.embedding_duplicates(spark, sample_dir),
        brute_force_duplicates(vectors, 0.95),
    )


def test_fingerprints_are_unsigned_hexadecimal(spark, sample_dir, texts):
    assert_rows(
        queries.simhash_duplicates(spark, sample_dir).select("doc_id", "fingerprint"),
        [(doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()],
    )


def test_token_dataset_matches_reference_tokenizer(spark, sample_dir, texts):
    ids = reference_token_ids("byte_bpe_50k.json", texts.values())
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_rows(queries.token_dataset(spark, sample_dir), list(expected))


@pytest.mark.parametrize("corpus", ["typical", "odd"])
def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, documents, no_rows, corpus
):
    data_dir = sample_dir if corpus == "typical" else no_rows
    stage_dfs = [
        (
            queries.read_documents(spark, data_dir)
            if corpus == "typical"
            else documents(EDGE_CASE_ROWS)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    assert (
        set(raw) >= set(filtered) > set(exact_deduped) > set(near_deduped) >= set(mixed)
    )
    assert len(filtered) > 0.8 * len(raw)
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in filtered}
    )
    assert max(Counter(mixed).values()) == 2
    assert_rows(
        [(chunk.doc_id, chunk.start, chunk.ids_crc32) for chunk in chunks],
        [
            (row.doc_id, start, checksum(ids[start : start + 2048]))
            for row, ids in zip(
                mixed,
                reference_token_ids("word_bpe_49k.json", [row.text for row in mixed]),
            )
            for start in range(0, len(ids), 2048)
        ],
    )
    min_sequences = sum(chunk.length for chunk in chunks) / 2048
    assert len(collect_validated_sequences(chunks, 2048)) <= 1.005 * min_sequences + 1


def test_cli_writes_token_id_sequences(spark, no_rows):
    rows = [(1, "one small text", "web"), (2, "one small text", "web")]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), f"{no_rows}/documents.parquet"
    )
    corpus_pipeline.main([no_rows, f"{no_rows}/sequences"])
    (sequence,) = spark.read.parquet(f"{no_rows}/sequences").collect()
    (ids,) = reference_token_ids("word_bpe_49k.json", ["one small text"])
    assert (sequence.doc_ids, np.frombuffer(sequence.ids, "<u4").tolist()) == (
        [2, 2],
        ids * 2,
    )


def test_written_sequences_follow_curriculum(spark, no_rows):
    rows = [
        (n, generate_text(n, 60 + n % 7), "fading" if n % 4 else "growing")
        for n in range(6000)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), f"{no_rows}/documents.parquet"
    )
    corpus_pipeline.main([no_rows, f"{no_rows}/sequences"])
    sequences = pq.read_table(f"{no_rows}/sequences")
    assert sequences["sequence_id"].to_pylist() == list(range(len(sequences)))
    is_growing = np.concatenate(sequences["doc_ids"].to_pylist()) % 4 == 0
    shares = [quarter.mean() for quarter in np.array_split(is_growing, 4)]
    midpoints = np.arange(0.125, 1, 0.25)
    assert shares == pytest.approx((0.5 + midpoints) / (4.5 - midpoints), abs=0.03)


def test_readme_example_runs(spark, documents, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace(
        "/data/tokenizer.json", str(tokenizer_file("byte_bpe_50k.json"))
    )
    namespace = {
        "spark": spark,
        "crawl": documents([(1, "a", "web"), (2, "b", "books")]),
    }
    exec(example.replace('"/data/', f'"{tmp_path}/'), namespace)
    assert [row.doc_id for row in namespace["in_training_order"].collect()] == [
        1,
        2,
        1,
        2,
    ]
    assert_rows(namespace["tokens"].select("doc_id", "start"), [(1, 0), (2, 2)])
