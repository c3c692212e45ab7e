"""Arrow and NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in portions of about this size, so that the arrays made from it stay in the processor's cache.
CHUNK_BYTES = 2**19


def chunk_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive whole texts of about ``PORTION_BYTES`` together, each time with the number of the first."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    for first, last in iter_runs(ends // CHUNK_BYTES):
        yield first, texts[first:last].to_pylist()


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = columns[0][1:] != columns[0][:-1]
    for values in columns[1:]:
        first[1:] |= values[1:] != values[:-1]
    return first


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns)).tolist()
    return zip(starts, [*starts[1:], len(columns[0])])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``(i, j)`` with ``j < counts[i]``, in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of unsigned 64-bit numbers whose output looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(rows: Sequence[np.ndarray] | np.ndarray) -> pa.ListArray:
    """One or more rows of numbers as an Arrow column of lists."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """An Arrow column of one or more equally long lists as a matrix."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The groups of a partition that is sorted by integer keys. For tiny groups this beats ``applyInArrow``."""
    pending, pending_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in iter_runs(*columns):
            key = [values[start] for values in columns]
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)


def label_components(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each node of a small graph, the least node that the edges ``one[i] - other[i]`` connect it to."""
    root = np.arange(n_nodes)
    while (apart := root[one] != root[other]).any():
        one, other = root[one[apart]], root[other[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root


def count_set_overlaps(
    n_sets: int, owners: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """How many values each two of a few sets share, given as pairs ``(owner, value)``. The diagonal means nothing.

    Sorting by value gives each value's inverted list, which adds one to every pair of its owners.
    """
    by_value = np.argsort(values)
    opens = is_run_start(values[by_value])
    shared = ~(opens & np.roll(opens, -1))
    owners = owners[by_value][shared]
    lists = np.cumsum(opens[shared]) - 1
    counts = np.zeros((n_sets, n_sets), np.int64)
    at_once = 2**22 // n_sets + 1
    for start, end in iter_runs(lists // at_once):
        columns = lists[start:end] % at_once
        is_listed = np.zeros((n_sets, columns[-1] + 1), np.float32)
        is_listed[owners[start:end], columns] = 1
        counts += (is_listed @ is_listed.T).astype(np.int64)
    return counts


def unnest(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element of an Arrow column of lists: its row, its place in the list and its value."""
    return *expand_counts(np.asarray(pc.list_value_length(lists))), np.asarray(
        pc.list_flatten(lists)
    )
