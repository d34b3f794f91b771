"""Vectorized word scanning of Arrow text columns.

Texts arrive in Arrow batches; their bytes are scanned in blocks of whole texts
with NumPy, so the cost per word is a few machine operations and memory stays
bounded by the block, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
BYTE_CODE = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Code of each byte of a lower-cased word; white space adds nothing to a hash.
WORD_CODE = np.where(SPACE, np.uint64(0), BYTE_CODE[LOWER])

# Terms are runs of ASCII letters, digits and non-ASCII bytes; marks are the other printable runs.
TERM = np.zeros(256, dtype=bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
TERM_CODE = np.where(TERM, BYTE_CODE[LOWER], np.uint64(0))


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and where each text starts in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``max_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size - 1`` of ``base``, kept while a task runs."""
    if base not in _tables or len(_tables[base]) < size:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = np.multiply.accumulate(table)
    return _tables[base][:size]


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of the codes from each start up to the next start; zeros do not count.

    A polynomial over the whole block is cut at the starts, and each part is
    scaled back by the inverse power of its start, so equal words hash alike
    wherever they stand.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    size = 1 << max(18, int(len(codes)).bit_length())
    sums = np.add.reduceat(codes * _powers(_BASE, size)[:len(codes)], starts)
    return mix(sums * _powers(_INVERSE, size)[starts])


def word_starts(block: Block, solid: np.ndarray) -> np.ndarray:
    """Where runs of ``solid`` bytes begin; a run never spans two texts."""
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = block.offsets[:-1][block.offsets[:-1] < len(solid)]
    begins[firsts] = solid[firsts]
    return np.flatnonzero(begins)


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each white-space-separated word (A-Z lower-cased) and the bounds of each text's words."""
    starts = word_starts(block, ~SPACE[block.data])
    return run_hashes(WORD_CODE[block.data], starts), np.searchsorted(starts, block.offsets)


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`words`, for terms: punctuation separates words and is left out."""
    starts = word_starts(block, TERM[block.data])
    return run_hashes(TERM_CODE[block.data], starts), np.searchsorted(starts, block.offsets)


def terms_and_marks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of terms and of runs of punctuation in their order, where each starts, and each text's bounds."""
    kind = np.where(TERM, 1, np.where(SPACE, 0, 2)).astype(np.uint8)[block.data]
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    firsts = block.offsets[:-1][block.offsets[:-1] < len(kind)]
    begins[firsts] = kind[firsts] > 0
    starts = np.flatnonzero(begins)
    return run_hashes(WORD_CODE[block.data], starts), starts, np.searchsorted(starts, block.offsets)
