"""Minimizer-based suffix sampling that covers all fixed-length windows of a corpus.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each window gets an *anchor*, a
content-defined position, so identical windows have it at the same offset. Consecutive windows usually share an
anchor and form a *segment*. The suffixes that start at anchors are enough to find every duplicate window.

A segment's *core* is the bytes, starting at the anchor, that every window with that anchor must contain. Segments
that share a window have identical cores, so the core is the partition key. Segments with a hot key are split into
smaller ones, whose longer cores spread them across more keys. In the limit, a core is an entire window.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from accesswatch.llm.texts import GOLDEN_RATIO_64, TextBlock, sliding_argmin

# (bytes of consecutive windows, byte offset of the anchor, number of candidate anchor positions per window)
Segment = tuple[bytes, int, int]

# Maximum number of sub-segments when splitting a segment with a hot key.
CUTS = 7

_RANKED_BYTES = 8
_WINDOWS_PER_BATCH = 2**16
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTIPLE_SPACES = re.compile(b"   *")


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection for windows of ``length`` units (bytes here). Starts and candidate counts are in units."""

    length: int

    def __post_init__(self):
        if self.length < _RANKED_BYTES:
            raise ValueError(
                f"windows must be at least {_RANKED_BYTES} bytes or words long"
            )

    @property
    def shortest_core(self) -> int:
        return max(_RANKED_BYTES, self.length // CUTS + 1)

    def stretches(self, texts: TextBlock) -> Iterator[tuple[int, int, Segment]]:
        """Yield (text index, start position, segment) tuples. The anchor is the 8-gram with the smallest hash."""
        num_candidates = self.length - self.shortest_core + 1
        for text_index, text in enumerate(map(self._spell, texts.each)):
            offsets = self._offsets(text)
            num_windows = len(offsets) - self.length
            for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
                batch_offsets = offsets[batch_start:]
                batch_size = min(_WINDOWS_PER_BATCH, num_windows - batch_start)
                anchors = sliding_argmin(
                    self._grams(text, batch_offsets[: batch_size + num_candidates - 1])
                    * GOLDEN_RATIO_64,
                    num_candidates,
                )
                starts = [
                    0,
                    *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                ]
                for start, end, anchor in zip(
                    starts, [*starts[1:], batch_size], anchors[starts].tolist()
                ):
                    data = text[
                        batch_offsets[start] : batch_offsets[end + self.length - 1]
                    ]
                    yield text_index, batch_start + start, (
                        data,
                        batch_offsets[anchor] - batch_offsets[start],
                        num_candidates,
                    )

    def core(self, segment: Segment) -> int:
        """Return a 63-bit hash of the segment's core."""
        data, anchor, num_candidates = segment
        return (
            xxh3_64_intdigest(
                self._first(data[anchor:], self.length - num_candidates + 1)
            )
            >> 1
        )

    def narrower(self, segment: Segment) -> Iterator[tuple[int, Segment]]:
        """Split a segment's windows by distance from the anchor, yielding (relative start, sub-segment) pairs."""
        data, anchor, num_candidates = segment
        offsets = self._offsets(data)
        num_candidates = -(-num_candidates // CUTS)
        last_window = len(offsets) - 1 - self.length
        for new_anchor in range(self.units(data, anchor), -1, -num_candidates):
            first = max(0, new_anchor - num_candidates + 1)
            last = min(new_anchor, last_window)
            if first <= last:
                yield first, (
                    data[offsets[first] : offsets[last + self.length]],
                    offsets[new_anchor] - offsets[first],
                    num_candidates,
                )

    def units(self, data: bytes, end: int) -> int:
        """Count the complete units in the first ``end`` bytes."""
        return end

    def backwards(self, data: bytes) -> bytes:
        """Reverse the data, keeping it in a form that ``units`` can count."""
        return data[::-1]

    def _spell(self, text: bytes) -> bytes:
        """Normalize the text for comparison."""
        return text

    def _offsets(self, data: bytes) -> Sequence[int]:
        """Return the start offset of each unit, followed by the end offset of the last one."""
        return range(len(data) + 1)

    def _grams(self, data: bytes, offsets: Sequence[int]) -> np.ndarray:
        """Return the 8-byte n-gram at each offset. The offsets must belong to consecutive units."""
        return np.ndarray(len(offsets), "<u8", data, offsets[0], strides=1)

    def _first(self, data: bytes, num_units: int) -> bytes:
        return data[:num_units]


class WordAnchoring(Anchoring):
    """Anchor selection for windows of ``length`` words. Whitespace is normalized to one space after each word."""

    def units(self, data: bytes, end: int) -> int:
        return data.count(b" ", 0, end)

    def backwards(self, data: bytes) -> bytes:
        return (data[::-1] + b" ")[1:]

    def _spell(self, text: bytes) -> bytes:
        return _MULTIPLE_SPACES.sub(
            b" ", text.translate(_WHITESPACE_TO_SPACE) + b" "
        ).lstrip()

    def _offsets(self, data: bytes) -> Sequence[int]:
        return memoryview(
            np.flatnonzero(np.frombuffer(b" " + data, np.uint8) == ord(" "))
        )

    def _grams(self, data: bytes, offsets: Sequence[int]) -> np.ndarray:
        return np.ndarray(offsets[-1] + 1, "<u8", data, strides=1)[np.asarray(offsets)]

    def _first(self, data: bytes, num_units: int) -> bytes:
        return data.removesuffix(data.split(b" ", num_units)[-1])
