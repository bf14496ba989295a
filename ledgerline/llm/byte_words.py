"""Words of many texts at once, found and hashed in the bytes of an Arrow column.

UTF-8 gives every character beyond ASCII bytes of 128 and more, so a class of word characters that
holds all of these and some ASCII characters is a class of bytes. That lets NumPy find the words of a
whole batch without a Python object for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WORDS_AT_ONCE = 200_000


def byte_class(separators: str) -> np.ndarray:
    """For each byte whether it belongs to a word: all but the given ASCII characters do."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators.encode("ascii"))] = False
    return is_word


@dataclass(frozen=True)
class Words:
    """Words in the order of the texts: the ``row`` that each is in, and a 64-bit ``hash`` of its bytes."""

    row: np.ndarray
    hash: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scattered so that every bit depends on all others (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """The words of every text; null has none. With ``lower``, A-Z are hashed as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = is_word[data]
    text_starts = offsets[:-1][offsets[:-1] < size]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    hashes = np.empty(len(starts), dtype=np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        own = starts[at:at + WORDS_AT_ONCE]
        end = starts[at + len(own)] if at + len(own) < len(starts) else size
        place = np.arange(own[0], end) - np.repeat(own, np.diff(np.append(own, end)))
        scattered = mixed((place.astype(np.uint64) << np.uint64(8)) + data[own[0]:end] + np.uint64(1))
        hashes[at:at + len(own)] = np.add.reduceat(scattered * inside[own[0]:end], own - own[0])
    return Words(np.searchsorted(offsets, starts, side="right") - 1, hashes)


def bounded_slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts have about ``SLICE_BYTES`` together; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(part))):
        yield batch.slice(start, end - start)
