"""Vector operations on the ragged data of one task.

Ragged data is a flat array and its *offsets*: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row costs a task beyond the bytes of its text.
_ROW_OVERHEAD_BYTES = 64


def release_memory() -> None:
    """Return freed memory to the system. Arrow and NumPy each keep their own, in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of ragged data, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs along which no key changes."""
    edges = np.zeros(len(keys[0]) + 1, bool)
    edges[[0, -1]] = True
    for key in keys:
        edges[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(edges)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for integers, far faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_run_offsets(ordered)[:-1]]


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices that cost less than ``limit``, not counting their last item."""
    cuts = find_run_offsets(lengths_to_offsets(costs)[:-1] // limit).tolist()
    return map(slice, cuts, cuts[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values, with the multipliers of SplitMix64."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce every ``width`` consecutive values, by combining halves that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, which depends on their order."""
    return mix64(reduce_windows(hashes, width, lambda left, right: mix64(left) + right))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of a list column. A null list is empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. A null value is empty."""
    values = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ragged data of any fixed-width type as a binary column."""
    bounds = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The byte ranges of ``data`` as a binary column. They may overlap."""
    lengths = ends - starts
    parts = [
        data[concat_ranges(starts[part], lengths[part])]
        for part in slice_by_cost(lengths, 2**16)
    ]
    return to_binary_array(
        np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths)
    )


def read_at_byte_offsets(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """For each byte and ``padding`` more, the number that starts there. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def estimate_text_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes that each text takes in a task; even a null takes some."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``limit`` bytes of ``text``, in their order."""
    held, room = [], limit
    for batch in batches:
        release_memory()
        costs = lengths_to_offsets(estimate_text_bytes(batch["text"]))
        start = 0
        while start < len(batch):
            end = min(int(np.searchsorted(costs, costs[start] + room)), len(batch))
            held.append(batch[start:end])
            room = room - (costs[end] - costs[start])
            start = end
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup rows that are sorted by ``key`` into tables that divide no group."""
    held = []
    for batch in filter(len, batches):
        last_group = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group:
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)
