"""Elias-Fano coding: n ascending integers up to u in about n * (2 + log2(u / n)) bits."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Number of values, low bits per value, and the byte lengths of the low bits, high bits and samples.
_HEADER = struct.Struct("<IBIII")
_SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """An integer sequence stored as verbatim low bits and unary-coded gaps between high bits.

    Value i sets the bit at its high part plus i. ``samples`` stores the position of every 256th
    set bit, so `select` only scans from the nearest preceding sample.
    """

    count: int
    low_bits: int
    lows: bytes
    highs: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned 64-bit integers."""
        values = np.asarray(values, "<u8")
        if len(values) >= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "The values must be in ascending order, and fewer than 2**30"
            )
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        lows = _unpack_bits(values.tobytes()).reshape(-1, 64)[:, :low_bits]
        bit_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(bit_positions[-1] + 1, np.uint8)
        highs[bit_positions] = 1
        samples = bit_positions[::_SAMPLE_INTERVAL].astype("<u4").tobytes()
        return cls(len(values), low_bits, _pack_bits(lows), _pack_bits(highs), samples)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is outside the {self.count} values")
        if start == stop:
            return np.zeros(0, np.uint64)
        samples = np.frombuffer(self.samples, "<u4")
        (start_sample, offset), stop_sample = divmod(start, _SAMPLE_INTERVAL), -(
            -stop // _SAMPLE_INTERVAL
        )
        start_bit = int(samples[start_sample])
        stop_bit = (
            int(samples[stop_sample])
            if stop_sample < len(samples)
            else 8 * len(self.highs)
        )
        bit_positions = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.highs, start_bit, stop_bit))[
                offset:
            ][: stop - start]
        )
        lows = np.zeros((stop - start, 64), np.uint8)
        unpacked_lows = _unpack_bit_range(
            self.lows, start * self.low_bits, stop * self.low_bits
        )
        lows[:, : self.low_bits] = unpacked_lows.reshape(stop - start, self.low_bits)
        highs = (bit_positions - np.arange(start, stop)).astype(np.uint64)
        return highs << self.low_bits | np.frombuffer(_pack_bits(lows), "<u8")

    def to_bytes(self) -> bytes:
        """Serialize the sequence to the binary format expected by `read`."""
        parts = (self.lows, self.highs, self.samples)
        return _HEADER.pack(self.count, self.low_bits, *map(len, parts)) + b"".join(
            parts
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize one sequence, leaving the stream positioned immediately after it."""
        count, low_bits, *lengths = _HEADER.unpack(stream.read(_HEADER.size))
        return cls(count, low_bits, *map(stream.read, lengths))


def _unpack_bits(data: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")


def _unpack_bit_range(data: bytes, start: int, stop: int) -> np.ndarray:
    return _unpack_bits(data[start // 8 : (stop + 7) // 8])[start % 8 :][: stop - start]


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()
