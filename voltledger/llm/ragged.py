"""Ragged arrays (variable-length rows in flat arrays) for NumPy code running in Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of this size to bound memory use regardless of Spark's batch size.
CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def row_numbers(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an integer or boolean array aligned with ``values``."""
        return np.diff(sizes_to_offsets(counts)[self.offsets])

    def append(self, other: "Ragged") -> "Ragged":
        """Return a new ragged array with the rows of ``other`` appended."""
        offsets = np.append(self.offsets, self.offsets[-1] + other.offsets[1:])
        return Ragged(np.append(self.values, other.values), offsets)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``v`` with all values in row ``v`` of ``lookup``."""
        sizes = lookup.sizes[self.values]
        offsets = sizes_to_offsets(sizes)
        source_indices = np.repeat(lookup.offsets[self.values] - offsets[:-1], sizes)
        source_indices += np.arange(len(source_indices))
        return Ragged(lookup.values[source_indices], offsets[self.offsets])

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array with each row's bytes as one value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size up to ``max_size``; an oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that chunk non-null texts by byte size without splitting any text."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a ragged array. Texts must not be null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any non-nested type to NumPy, copying if necessary."""
    return values.to_numpy(zero_copy_only=False)
