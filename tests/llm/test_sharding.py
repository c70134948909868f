from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallymill.llm.sharding import assign_shards, write_shards
from tallymill.session import spark_settings
from tests.compare import assert_rows, list_data_files
from tests.llm.conftest import EDGE_CASE_ROWS

SOURCE_COUNTS = {"web": 1201, "books": 400, None: 160, "code": 42}
ROWS = [
    (doc_id, "text", source)
    for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


def test_shards_and_shard_prefixes_preserve_source_proportions(documents):
    manifest = assign_shards(documents(ROWS), 8).orderBy("shard", "slot").collect()
    assert sorted(row.doc_id for row in manifest) == list(range(len(ROWS)))
    for shard in range(8):
        rows = [row for row in manifest if row.shard == shard]
        assert len(rows) in (225, 226) and [row.slot for row in rows] == list(
            range(len(rows))
        )
        for prefix_size in (50, len(rows)):
            counts = Counter(row.source for row in rows[:prefix_size])
            assert all(
                abs(counts[source] - n * prefix_size / len(ROWS)) <= 2
                for source, n in SOURCE_COUNTS.items()
            )


def test_shard_assignment_depends_on_seed_not_partitioning(spark, documents):
    baseline = sorted(assign_shards(documents(ROWS), 3).collect())
    with spark_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted(assign_shards(documents(ROWS[::-1]), 3).collect()) == baseline
    assert sorted(assign_shards(documents(ROWS), 3, seed=1).collect()) != baseline


@pytest.mark.parametrize("shards", [3, 20])
def test_written_shards_contain_all_edge_case_rows_in_slot_order(
    spark, documents, tmp_path, shards
):
    docs = documents(EDGE_CASE_ROWS)
    output_dir = tmp_path / "shards"
    write_shards(docs, assign_shards(docs, shards), str(output_dir))
    assert_rows(spark.read.parquet(str(output_dir)).select("document.*"), docs)
    for shard in range(shards):
        files = sorted(list_data_files(output_dir / f"shard={shard}"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (
            slots == list(range(len(slots)))
            and abs(len(slots) - len(EDGE_CASE_ROWS) / shards) < 1
        )
