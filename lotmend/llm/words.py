"""Splitting and hashing words inside tasks, a slice of an Arrow batch at a time."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Working arrays take some twenty times the text that they describe.
_SLICE_BYTES = 2 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about two megabytes of ``text``. No text is cut."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            firsts = np.flatnonzero(
                np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1)
            )
            for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
                yield batch.slice(first, end - first)


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all values, which are not null, and the bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def dictionary_encode_parts(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Cut bytes at ``starts``. Returns each part's index into the distinct parts, and those."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return parts.indices.to_numpy(), parts.dictionary


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> WordBatch:
        """Lower-case A-Z and take the runs between separators, which must be ASCII."""
        data, bounds = flatten_to_bytes(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(data.translate(is_word_byte), bool)
        continues = np.append(False, inside)
        continues[bounds] = False
        begins = inside & ~continues[:-1]
        letters = np.frombuffer(data.lower().translate(None, separators), np.uint8)
        codes, vocabulary = dictionary_encode_parts(
            letters, np.flatnonzero(begins[inside])
        )
        return cls(codes, vocabulary, np.searchsorted(np.flatnonzero(begins), bounds))

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every batch."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Hash arrays of integers element by element. Their order matters."""
    hashed = first.astype(np.uint64)
    for other in others:
        hashed = mix64(hashed + np.uint64(0x9E3779B97F4A7C15)) ^ other.astype(np.uint64)
    return mix64(hashed)
