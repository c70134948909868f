"""Line-level deduplication that uses winnowing to remove runs of lines seen earlier in the corpus.

A window is a minimal run of lines that is long enough to remove. Each window selects its smallest
line hash as a fingerprint, so two copies of a long enough run are guaranteed to share one. Only
fingerprints are matched across the corpus. Each match is extended backwards and forwards over the
windows that selected it, and duplicate extensions are merged into runs.

Occurrences are grouped rather than joined pairwise, so a passage that appears in a million
documents produces only a million rows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallymill.llm.documents import (
    KEY_TYPE,
    document_key,
    map_batches,
    text_bytes,
    slice_text_batches,
)
from tallymill.operators.joins import join_lookup
from tallymill.storage import stored

_SLICE_BYTES = 4 * 2**20
_LINE_SIGNATURE_SCHEMA = pa.schema(
    {
        "hashes": pa.list_(pa.binary()),
        "words": pa.list_(pa.int32()),
        "selected": pa.list_(
            pa.struct({"line": pa.int32(), "fingerprint": pa.int64()})
        ),
    }
)
_EXTENSIONS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "digest": pa.binary()})
)


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return each row's deduplicated ``text`` and the number of lines and runs removed.

    A line is removed if it is part of a run of at least ``min_lines`` lines, or ``min_words``
    words, that also starts earlier: in a document with a smaller id (nulls first), or earlier in
    the same document. Comparison ignores leading and trailing ASCII whitespace. Blank lines neither
    count towards nor end a run, and are removed only from inside one. Duplicate rows are treated as
    one document and get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    winnower = _Winnower(min_lines, min_words)
    texts = docs.select(document_key(), text_bytes().alias("text"))
    schema = (
        f"key {KEY_TYPE}, hashes array<binary>, words array<int>, "
        "selected array<struct<line: int, fingerprint: long>>"
    )
    signatures = stored(map_batches(texts, winnower.outline, schema), "outlines")
    matched = signatures.drop("selected").join(_find_matching_lines(signatures), "key")
    schema = f"key {KEY_TYPE}, runs array<struct<start: int, end: int, digest: binary>>"
    extensions = map_batches(matched, winnower.extend, schema).select(
        "key", F.inline("runs")
    )
    marked = texts.join(
        _find_duplicate_extensions(stored(extensions, "extensions")), "key", "left"
    )
    schema = "doc_id long, text binary, removed_lines long, removed_runs long"
    cleaned = map_batches(
        marked.select("key.doc_id", "text", "repeats"),
        _remove_runs_from_batches,
        schema,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _Winnower:
    min_lines: int
    min_words: int

    def outline(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's signature: line hashes, word counts and selected fingerprints."""
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            rows = [self._outline(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _LINE_SIGNATURE_SCHEMA).add_column(
                0, "key", batch["key"]
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend each matched line to every window that selected it, and hash those windows."""
        for batch in batches:
            columns = (
                batch[name].to_numpy(False) for name in ("hashes", "words", "matched")
            )
            runs = [
                self._extend(*(values.tolist() for values in row))
                for row in zip(*columns)
            ]
            yield pa.record_batch(
                {"key": batch["key"], "runs": pa.array(runs, _EXTENSIONS_TYPE)}
            )

    def _outline(self, text: bytes) -> dict:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        hashes = list(map(xxh3_128_digest, lines))
        n_words = [len(line.split()) for line in lines]
        selected = {line for _, line, _ in self._windows(hashes, n_words)}
        fingerprints = [
            (line, int.from_bytes(hashes[line][8:], signed=True)) for line in selected
        ]
        return {"hashes": hashes, "words": n_words, "selected": fingerprints}

    def _extend(
        self, hashes: list[bytes], n_words: list[int], matched: list[int]
    ) -> list[tuple]:
        anchors = set(matched)
        return [
            (start, end, xxh3_128_digest(b"".join(hashes[start:end])))
            for start, line, end in self._windows(hashes, n_words)
            if line in anchors
        ]

    def _windows(
        self, hashes: list[bytes], n_words: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, selected line, end) for the windows that start or end at each line."""
        offsets = list(accumulate(n_words, initial=0))
        n_lines = len(n_words)
        forward_windows = (
            (
                i,
                min(
                    i + self.min_lines,
                    bisect_left(offsets, offsets[i] + self.min_words),
                ),
            )
            for i in range(n_lines)
        )
        backward_windows = (
            (
                max(
                    i - self.min_lines,
                    bisect_right(offsets, offsets[i] - self.min_words) - 1,
                ),
                i,
            )
            for i in range(1, n_lines + 1)
        )
        for start, end in set(chain(forward_windows, backward_windows)):
            if start >= 0 and end <= n_lines:
                yield start, hashes.index(min(hashes[start:end]), start), end


def _find_matching_lines(signatures: DataFrame) -> DataFrame:
    """Return each document's selected lines whose fingerprint is also selected elsewhere."""
    positions = signatures.select("key", F.inline("selected"))
    duplicates = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = join_lookup(positions, duplicates, ["fingerprint"], "left_semi")
    return matches.groupBy("key").agg(F.collect_set("line").alias("matched"))


def _find_duplicate_extensions(extensions: DataFrame) -> DataFrame:
    """Return each document's extensions that are not the first occurrence of their digest."""
    position = F.struct("key", "start")
    stats = extensions.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    return (
        join_lookup(extensions, stats.filter("n > 1"), ["digest"], "inner")
        .filter(position != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.array("start", "end")).alias("repeats"))
    )


def _remove_runs_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        results = map(
            _remove_runs_from_text,
            batch["text"].to_pylist(),
            batch["repeats"].to_pylist(),
        )
        column_names = ["doc_id", "text", "removed_lines", "removed_runs"]
        yield pa.record_batch(
            [batch["doc_id"], *map(pa.array, zip(*results))], column_names
        )


def _remove_runs_from_text(
    text: bytes, repeats: Sequence[list[int]] | None
) -> tuple[bytes, int, int]:
    if not repeats:
        return text, 0, 0
    runs = []
    for start, end in sorted(repeats):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    lines = text.split(b"\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    output, cursor = [], 0
    for start, end in runs:
        output += lines[cursor : nonblank_indices[start]]
        cursor = nonblank_indices[end - 1] + 1
    return (
        b"\n".join(output + lines[cursor:]),
        sum(end - start for start, end in runs),
        len(runs),
    )
