import io
import math
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tallymill.llm import tokenizing
from tallymill.llm.elias_fano import EliasFano
from tallymill.llm.token_files import TokenFile, read_token_files, write_token_files
from tallymill.llm.tokenizing import TextEncoder
from tallymill.session import spark_settings
from tests.llm.conftest import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [*"   \n\n\t\r\x1f\x85\xa0   　aZΣé́à7!😀", "'s", "<|endoftext|>"]


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder.from_file(tokenizer_file(name), 0, reuse_words=True)


def encode_to_ids(name: str, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )
    encoded_batches = encoder(name).encode(iter([batch]))
    return [
        ids.tolist()
        for _, tokens, offsets in encoded_batches
        for ids in np.split(tokens, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_word_caching_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(EDGE_CASE_FRAGMENTS, size=i % 25)) for i in range(5000)]
    assert encode_to_ids(name, texts) == reference_token_ids(name, texts)
    assert encode_to_ids(name, ["", ""]) == [[0], [0]]


def test_word_caching_rejects_tokenizer_without_word_splitting(tmp_path):
    Tokenizer(models.WordLevel({"any": 0}, "any")).save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="cannot be reused"):
        TextEncoder.from_file(tmp_path / "whole.json", 0, reuse_words=True)


@settings(deadline=None)
@given(st.integers(0, 900), st.integers(0, 64), st.randoms(use_true_random=True))
def test_elias_fano_select_returns_any_slice(count, bits, rng):
    values = sorted(rng.getrandbits(bits) for _ in range(count))
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"next")
    encoded = EliasFano.read(stream)
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert encoded.select(start, stop).tolist() == values[start:stop]
    assert encoded.select(0, count).tolist() == values and stream.read() == b"next"


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    bits_per_value = 8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < math.log2(boundaries[-1] / len(boundaries)) + 2.2
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id, width", [(0, 2), (70_000, 4)])
def test_token_files_round_trip_all_documents_in_order(
    spark, documents, tmp_path, end_id, width
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(100 + 7 * n, generate_text(n, n % 40)) for n in range(900)],
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [
        [*token_ids[:-1], end_id]
        for token_ids in reference_token_ids(BYTE_LEVEL, [row[1] for row in rows])
    ]
    text_encoder = TextEncoder.from_file(
        tokenizer_file(BYTE_LEVEL), end_id, reuse_words=width == 2
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(rows), text_encoder, str(tmp_path), file_tokens=5000
        )
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "data" / "abandoned.bin").write_bytes(b"\x01")

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == ids

    manifest = (
        spark.read.parquet(str(tmp_path / "manifest"))
        .orderBy("task", "serial")
        .collect()
    )
    arrays = [
        np.fromfile(tmp_path / "data" / f"{row.name}.bin", f"<u{width}")
        for row in manifest
    ]
    assert np.array_equal(np.concatenate(arrays), np.concatenate(ids))
    files = [TokenFile(str(tmp_path), row.name) for row in manifest]
    assert (
        len(files) > 8 and [tokens.tolist() for file in files for tokens in file] == ids
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(rows), text_encoder, str(tmp_path))
