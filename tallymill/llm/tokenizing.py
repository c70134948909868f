"""Text tokenization with a pretrained tokenizer."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.documents import slice_text_batches

_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 10 * 2**20
_TEXT_BATCH_SIZE = 256

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = (
    "It's  the end of the line,\n\nin the U.S. \u00a0 and\t \n 12 34 e\u0301 (ÉTÉ) \n"
)


@dataclass(frozen=True)
class TextEncoder:
    """Wrapper for a ``tokenizers`` tokenizer that appends an end-of-document token to each text.

    No other special tokens are added, and special token strings in the input are encoded as plain
    text. ``reuse_words`` caches token ids per distinct word, which is many times faster. The output
    is identical for any tokenizer that always splits between a word and its trailing whitespace.
    """

    definition: str = field(repr=False)
    end_id: int
    reuse_words: bool
    largest_id: int

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, reuse_words: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer JSON file. It is serialized with the job, so executors need no copy."""
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit integer")
        definition = Path(path).read_text(encoding="utf-8")
        encoder = _CachingTokenizer(definition)
        probe_texts = [_PROBE_TEXT.encode()]
        if reuse_words and encoder.by_words(probe_texts) != encoder.whole(probe_texts):
            raise ValueError(
                f"{path} does not split at white space, so words cannot be reused"
            )
        largest_id = max(end_id, *encoder.tokenizer.get_vocab().values())
        return cls(definition, end_id, reuse_words, largest_id)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield the non-text columns, flat token array and document offsets for each batch slice.

        The batches must have a non-null binary ``text`` column.
        """
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = _get_worker_tokenizer(self.definition)
            texts = batch["text"].to_pylist()
            encoded = (
                encoder.by_words(texts) if self.reuse_words else encoder.whole(texts)
            )
            offsets = encoded.offsets.to_numpy()
            tokens = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
            pa.default_memory_pool().release_unused()
            yield batch.drop_columns("text"), tokens, offsets + np.arange(len(offsets))


def token_bytes(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the tokens between consecutive offsets as little-endian uint32 values."""
    byte_offsets = pa.array(4 * offsets, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(tokens, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


class _CachingTokenizer:
    """A tokenizer with an LRU cache of token ids per word."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.ids = pa.array([], pa.large_binary()), self.whole([])

    def whole(self, texts: Sequence[bytes]) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXT_BATCH_SIZE]
            ]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def by_words(self, texts: Sequence[bytes]) -> pa.ListArray:
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        take_indices = np.full(len(distinct_words), -1)
        take_indices[input_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_ids = self.whole(distinct_words.take(misses).to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays([self.ids.take(hits), new_ids]).take(take_indices)

        is_unused = input_indices < 0
        lengths = pc.binary_length(self.words).to_numpy()
        free_bytes = (
            _REMEMBERED_BYTES
            - pc.sum(pc.binary_length(distinct_words), min_count=0).as_py()
        )
        retain_mask = pa.array(
            is_unused & (np.cumsum(lengths * is_unused) <= free_bytes)
        )
        self.words = pa.concat_arrays([distinct_words, self.words.filter(retain_mask)])
        self.ids = pa.concat_arrays([ids, self.ids.filter(retain_mask)])
        return ids


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with their leading whitespace, and each text's offset in it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_boundaries = np.cumsum([0, *map(len, texts)])
    separators = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    prev_byte = data[separators + 1]
    after_word = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(data[separators], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[after_word] + 2] = is_boundary[text_boundaries] = True
    word_boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_boundaries) - 1, buffers)
    return words, np.searchsorted(word_boundaries, text_boundaries)
