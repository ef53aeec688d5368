"""Small NumPy and Arrow routines for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some twenty times the bytes of their text, so tasks take text in small bites.
BATCH_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values (the SplitMix64 finaliser)."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some pieces starts if they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the piece to which each element belongs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the stretches in which no column changes."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of ``values``, which is 0 for an empty piece."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ordered spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def remove_spans(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> bytes | None:
    """``text`` with some ordered, disjoint spans of bytes taken out."""
    if not len(starts):
        return text
    kept = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return b"".join(text[start:end] for start, end in kept)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``column``; no row is cut."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(*runs(sizes_to_offsets(lengths)[:-1] // size)):
            yield batch.slice(start, count)


def iter_text_batches(
    texts: pa.Array, size: int = BATCH_BYTES
) -> Iterator[list[bytes | None]]:
    """The values of a binary column, in lists of about ``size`` bytes."""
    for bite in rebatch_by_bytes([pa.record_batch({"text": texts})], "text", size):
        yield bite["text"].to_pylist()


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One list per piece of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, end to end, and the offsets of the lists."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )
