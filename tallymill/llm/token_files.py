"""Corpus storage as flat arrays of token ids with Elias-Fano encoded document boundaries.

A dataset folder contains:

- ``data/NAME.bin``: token ids of consecutive documents, as little-endian uint16, or uint32 if the
  vocabulary requires it. A trainer can memory-map the file directly.
- ``data/NAME.idx``: a header, followed by the document boundaries and the document ids relative to
  the smallest id, both as `EliasFano` sequences. This takes about two bytes per document.
- ``manifest``: a Parquet table listing the files in order. Each task attempt uses unique file names
  and Spark commits only the manifest, so orphan files from a lost executor are never read.
"""

import io
import os
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import document_id, map_batches, text_bytes
from tallymill.llm.elias_fano import EliasFano
from tallymill.llm.tokenizing import TextEncoder, token_bytes
from tallymill.session import get_shuffle_partitions

# Signature, bytes per token, number of leading documents with a null id, and the smallest id.
_HEADER = struct.Struct("<4sBIq")
_SIGNATURE = b"TEF1"
_MANIFEST_SCHEMA = "task long, serial long, name string, documents long, tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENTS_PER_FILE = 2**20
_TOKEN_BATCH_SIZE = 2**21


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, folder: str, file_tokens: int = 2**27
) -> None:
    """Tokenize all documents and write them to a new dataset in ascending id order.

    Null ids sort first, ties are broken by text, and duplicate rows are preserved. An empty text is
    encoded as just the end-of-document token. Files roll over at the first document boundary at or
    beyond ``file_tokens``. The folder must be on a shared filesystem that PyArrow can open.
    """
    texts = docs.select(document_id(), text_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = map_batches(
        sorted_texts,
        partial(_write_partition, encoder, folder, file_tokens),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of the token width on disk.
    """
    # This window runs in a single partition, but its input is only one row per file.
    start = F.sum("tokens").over(Window.orderBy("task", "serial")) - F.col("tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    manifest = manifest.select("name", start.alias("start")).repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(manifest, partial(_read_partition, folder), _DOCUMENTS_SCHEMA)


class TokenFile:
    """Random-access reader for a token file named in the manifest. Does not require Spark."""

    def __init__(self, folder: str, name: str):
        self._files, self._path = _resolve_filesystem(f"{folder}/data/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        signature, self._width, self._unnamed, self._base = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if signature != _SIGNATURE:
            raise ValueError(f"{self._path}.idx is not a token index")
        self._boundaries = EliasFano.read(index)
        self._ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the tokens of the document at the zero-based ``index``."""
        return self.tokens(*self.boundaries(index, index + 1))

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents in ``[start, stop)``, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``."""
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", stop - start)

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order."""
        non_null_ids = self._ids.select(0, self._ids.count).view(np.int64) + self._base
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def _write_partition(
    encoder: TextEncoder,
    folder: str,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_width = 2 if encoder.largest_id < 2**16 else 4
    documents = chain.from_iterable(
        zip(
            batch["doc_id"].to_pylist(),
            np.split(tokens.astype(f"<u{byte_width}"), offsets[1:-1]),
        )
        for batch, tokens, offsets in encoder.encode(batches)
    )
    for file_index, first_doc in enumerate(documents):
        sort_keys = {"task": TaskContext.get().partitionId(), "serial": file_index}
        entry = _write_file(
            folder, chain([first_doc], documents), byte_width, file_tokens
        )
        yield pa.RecordBatch.from_pylist([sort_keys | entry])


def _write_file(
    folder: str, documents: Iterator[tuple], byte_width: int, file_tokens: int
) -> dict:
    """Write documents from the iterator until the file is full, and return its manifest entry."""
    name = uuid.uuid4().hex
    doc_ids = []
    boundaries = [0]
    fs, data_dir = _resolve_filesystem(f"{folder}/data")
    fs.create_dir(data_dir)
    with fs.open_output_stream(f"{data_dir}/{name}.bin", buffer_size=2**20) as stream:
        for doc_id, tokens in documents:
            stream.write(tokens)
            doc_ids.append(doc_id)
            boundaries.append(boundaries[-1] + len(tokens))
            if boundaries[-1] >= file_tokens or len(doc_ids) == _DOCUMENTS_PER_FILE:
                break
    null_count = doc_ids.count(None)
    base_id = min(doc_ids[null_count:], default=0)
    with fs.open_output_stream(f"{data_dir}/{name}.idx") as stream:
        stream.write(_HEADER.pack(_SIGNATURE, byte_width, null_count, base_id))
        stream.write(EliasFano.encode(boundaries).to_bytes())
        stream.write(
            EliasFano.encode(
                [doc_id - base_id for doc_id in doc_ids[null_count:]]
            ).to_bytes()
        )
    return {"name": name, "documents": len(doc_ids), "tokens": boundaries[-1]}


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = TokenFile(folder, entry["name"])
        doc_ids = file.doc_ids()
        boundaries = file.boundaries(0, len(file))
        _, batch_starts = np.unique(
            boundaries[:-1] // _TOKEN_BATCH_SIZE, return_index=True
        )
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(file)]):
            offsets = boundaries[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_bytes(
                        file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow filesystem and path."""
    parsed = urlparse(location)
    if parsed.scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(
            parsed.path if parsed.scheme else location
        )
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
