"""Vectorized text processing within a task: Arrow batches are split into small blocks and processed with NumPy."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2**19

# Odd 64-bit multiplier from the golden ratio, as in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class(members: bytes) -> bytes:
    """Build a lookup table for ``TextBlock.flags`` that matches the given bytes."""
    return bytes(byte in members for byte in range(256))


NON_SPACE = build_byte_class(bytes(range(256)).translate(None, whitespace.encode()))
ALPHANUMERIC = build_byte_class(
    (ascii_letters + digits).encode() + bytes(range(128, 256))
)


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts of about ``BLOCK_BYTES``, so memory scales with the longest text, not the batch."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // BLOCK_BYTES)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each i. Segments must cover all values and may be empty."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` 64-bit hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


class TextBlock:
    """Texts concatenated into one UTF-8 buffer, where text i starts at ``offsets[i]``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.each: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.joined = b"".join(self.each)
        self.offsets = np.cumsum([0, *map(len, self.each)])

    def __len__(self) -> int:
        return len(self.each)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``build_byte_class`` table."""
        return np.frombuffer(self.joined.translate(table), np.bool_)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``build_byte_class`` table."""
        return segment_sums(self.flags(table), self.offsets)


class TokenizedBlock:
    """A block's tokens (maximal runs of ``alphabet`` bytes), dictionary-encoded as ``codes`` into ``vocabulary``.

    Text i's tokens start at ``offsets[i]``, and ``owner`` holds each token's text index. Only A-Z is case-folded.
    """

    def __init__(
        self, texts: TextBlock, alphabet: bytes = NON_SPACE, fold_case: bool = False
    ):
        in_token = texts.flags(alphabet)
        is_continuation = np.zeros(len(in_token) + 1, np.bool_)
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        token_bytes = np.frombuffer(
            texts.joined.lower() if fold_case else texts.joined, np.uint8
        )[in_token]
        token_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.offsets = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owner = owners(self.offsets)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start positions of the n-grams of ``size`` tokens that lie within a single text."""
        end_text_indices = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` tokens at each position. Only those at ``gram_starts`` lie within one text."""
        hashes = self.hashes
        for offset in range(1, size):
            mixed = hashes[:-1] * GOLDEN_RATIO_64
            hashes = (mixed ^ mixed >> np.uint64(29)) + self.hashes[offset:]
        return hashes


def map_text_blocks(
    schema: str, function: Callable[..., Mapping], text: Column, *extra_cols: Column
) -> Column:
    """Compute a struct column block by block. ``function(TextBlock, *arrays)`` maps fields to one value per text."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def map_block(texts: pa.Array, *arrays: pa.Array) -> pa.Array:
        values = function(TextBlock(texts), *arrays)
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in fields],
            fields=fields,
        )

    def map_batch(*cols: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                map_block(*(col[block] for col in cols))
                for block in iter_block_slices(cols[0])
            ]
        )

    return arrow_udf(map_batch, struct)(text.cast("string"), *extra_cols)
