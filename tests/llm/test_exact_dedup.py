from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm.exact_dedup import DigestIndex
from tests.compare import assert_rows, list_data_files
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.test_plans import get_query_plan


def test_keeps_largest_id_among_duplicates(spark, documents):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "one"),
        (21, "One "),
        *[(100 + n, "hot") for n in range(50)],
    ]
    expected = []
    for doc_id, text, *_ in rows:
        matching_ids = [other[0] for other in rows if (other[1] or "") == (text or "")]
        keep_id = max(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    assert_rows(
        DigestIndex.temporary(spark).admit(documents(rows), "all").drop("key"), expected
    )


def test_incremental_batches_are_deduplicated_and_appended_to_index(
    spark, documents, tmp_path
):
    def ingest_batch(batch_name, rows):
        result = DigestIndex(spark, index_dir).admit(documents(rows), batch_name)
        return result.select("doc_id", "keep_id", "kept")

    index_dir = str(tmp_path / "it's an index")
    initial_tables = spark.catalog.listTables()
    DigestIndex(spark, index_dir, buckets=3)
    ingest_batch("monday", [(n, f"text {n}") for n in range(30)])
    first_batch_files = list_data_files(index_dir)
    second_batch = [(1, "text 1"), (40, "text 2"), (41, "new"), (42, "new")]
    for _ in range(2):
        result = ingest_batch("tuesday", second_batch)
        assert "Bucketed: true" in get_query_plan(
            result
        ) and "SortMergeJoin" in get_query_plan(result)
        assert_rows(
            result, [(1, 1, False), (40, 2, False), (41, 42, False), (42, 42, True)]
        )

    assert first_batch_files < list_data_files(index_dir)
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist() for file in list_data_files(index_dir)
    ]
    assert sum(map(len, digests_by_file)) == 31 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    assert (
        len({Path(file).name.split("_")[1] for file in list_data_files(index_dir)}) == 3
    )
    assert spark.catalog.listTables() == initial_tables
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, index_dir, buckets=4)


def test_index_copy_has_one_file_per_bucket_and_preserves_digests(
    spark, documents, tmp_path
):
    index = DigestIndex.temporary(spark)
    rows = [(n, f"text {n}") for n in range(40)]
    index.admit(documents(rows[:39]), "first")
    copy = index.copy_to(str(tmp_path / "copy"), buckets=2)
    assert len(list_data_files(copy.folder)) == 2
    assert_rows(
        copy.admit(documents(rows), "second").filter("kept").select("doc_id"), [(39,)]
    )


def test_deduplicates_on_normalized_text(spark, documents):
    docs = documents([(1, "Same"), (2, "sAME"), (3, None)])
    result = DigestIndex.temporary(spark).admit(docs, "all", F.lower("text"))
    assert_rows(result.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_deduplication_keeps_one_full_row_per_text(spark, documents):
    docs = documents(
        [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (3, None), (4, "")]
    )
    deduplicated = DigestIndex.temporary(spark).drop_copies(docs, "all")
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated, documents([(1, "a"), (2, "b"), (None, "c"), (4, "")]))
