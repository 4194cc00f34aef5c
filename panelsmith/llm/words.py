"""Vectorized tokenization of text batches into NumPy arrays, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take tens of bytes per byte of text, so this determines memory usage per task.
BATCH_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_strings(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy view of each string's UTF-8 bytes."""
        _, offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return RaggedArray(self.values[mask], self.offsets - dropped_before)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Copying them as raw bytes avoids building a per-value index."""
        selected = RaggedArray.from_strings(self.to_binary().take(indices))
        return RaggedArray(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row."""
        byte_offsets = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, byte_offsets, pa.py_buffer(self.values)]
        )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``BATCH_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(sizes) - sizes) // BATCH_BYTES
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1)).tolist()
        )
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def encode_tokens(
    token_lists: pa.ListArray, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, RaggedArray]:
    """Encode the non-empty tokens of each list as vocabulary indices, and return the vocabulary and the token ids.

    If no vocabulary is given, it is built from the distinct tokens. Otherwise, out-of-vocabulary tokens map to -1.
    """
    tokens = token_lists.flatten()
    if vocabulary is None:
        encoded = tokens.dictionary_encode()
        vocabulary = encoded.dictionary
        token_ids = encoded.indices
    else:
        token_ids = pc.index_in(tokens, vocabulary).fill_null(-1)
    rows = RaggedArray.from_lengths(
        token_ids.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return vocabulary, rows.where(pc.binary_length(tokens).to_numpy() > 0)


def split_words(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace and encode the words with :func:`encode_tokens`."""
    return encode_tokens(pc.ascii_split_whitespace(texts), vocabulary)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of every n-gram in an array of word ids or word hashes."""
    words = words.astype(np.uint64, copy=False)
    hashes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for shift in range(n):
        hashes += words[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes
