"""Vectorized word tokenization and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 8
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of SplitMix64.
_GAMMA, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. It is bijective, and every input bit affects every output bit."""
    values = values + _GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, stored as offsets into one byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` spans the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split one or more non-null texts on ASCII whitespace."""
        # Trailing spaces separate the texts and make it safe to read a full chunk from any byte of a word.
        empty, padding = (
            pa.scalar(b" " * width, pa.large_binary()) for width in (0, _CHUNK_BYTES)
        )
        _, offsets, data = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, padding
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, offsets[-1])
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunk_counts = (self.ends - self.starts + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        first_chunk = np.cumsum(chunk_counts) - chunk_counts
        offsets_in_word = (
            np.arange(chunk_counts.sum()) - np.repeat(first_chunk, chunk_counts)
        ) * _CHUNK_BYTES
        chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
        chunk_lengths = np.minimum(
            np.repeat(self.ends, chunk_counts) - chunk_starts, _CHUNK_BYTES
        )
        uint64_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        salted_chunks = (
            uint64_view[chunk_starts] & _PREFIX_BYTE_MASKS[chunk_lengths]
        ) + (offsets_in_word + chunk_lengths).view(np.uint64) * _GAMMA
        return np.add.reduceat(mix64(salted_chunks), first_chunk)

    def following(self) -> np.ndarray:
        """Return, for each word, the number of words that follow it in the same text."""
        return (
            np.repeat(self.bounds[1:], np.diff(self.bounds))
            - np.arange(len(self.starts))
            - 1
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    num_following = words.following()
    shingles = mix64(hashes)
    for offset in range(1, shingle_words):
        shingles = mix64(
            shingles + np.roll(hashes, -offset) * (num_following >= offset)
        )

    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        sorted_shingles = np.sort(
            shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )
        )
    return sets
