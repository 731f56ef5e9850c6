"""NumPy-backed ragged arrays for processing batches of texts, words or tokens in Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennantry.llm.memory import BATCH_BYTES, release_freed_memory


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column. This is the inverse of ``to_lists``."""
        values = np.asarray(pc.list_flatten(column)).view(np.uint64)
        return cls.of_lengths(values, np.asarray(pc.list_value_length(column)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.offsets[row_index] : self.offsets[row_index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(self.offsets[row_indices] - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def prepend_to_rows(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[:-1], value), self.lengths + 1
        )

    def append_to_rows(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert 64-bit values to an Arrow list array matching Spark's ``array<long>``."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, from 0 up to and including the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def slice_by_value_count(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes, regardless of row count."""
    return slice_by_value_count(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()), limit
    )


def sanitize_texts(column: pa.Array) -> pa.Array:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    try:
        return column.cast(pa.large_string())
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in column.to_pylist()]
        return pa.array(sanitized, pa.large_string())


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches limited by the byte size of ``text``."""
    yield from (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    )
    release_freed_memory()
