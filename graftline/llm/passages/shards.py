"""Find the repeated windows in one shard of segments using its suffix array.

Equal windows have their anchor at the same offset, so once segments are aligned at their anchors, only suffixes that
start on an eight-byte symbol boundary need sorting. Two windows that start ``lead`` bytes before such suffixes are
equal if the suffixes share the rest of the window and the preceding symbols end in the same ``lead`` bytes.
A set of windows is stored as a bitmask with one byte per symbol and one bit per lead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from graftline.llm.arrays import is_run_start, lengths_to_offsets, chunk_texts
from graftline.llm.passages.anchors import SYMBOL_BYTES
from graftline.llm.passages.induced_sort import sort_suffixes
from graftline.llm.passages.spill import SpillManager, AppendOnlyArray

_PLACEMENT_DTYPE = np.dtype([("digest", "V16"), ("start", np.int64), ("copied", bool)])
_PADDING = b"\xff"
_BYTE_LIMITS = np.array([256**count for count in range(SYMBOL_BYTES)], np.uint64)


def repeated_ranges(
    batches: Iterable[pa.RecordBatch], window: int, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Yield the ``digest``, ``first`` and ``last`` of each run of repeated windows in a shard of distinct segments.

    A deduplicated segment counts as many times as its ``copies`` value.
    """
    symbols = AppendOnlyArray(spill, np.uint64)
    window_masks = AppendOnlyArray(spill, np.uint8)
    placements = AppendOnlyArray(spill, _PLACEMENT_DTYPE)
    chunk_offsets = [(0, 0)]
    for batch in batches:
        for first_row, texts in chunk_texts(batch["data"]):
            encoded = _encode_segments(
                batch[first_row : first_row + len(texts)], texts, window
            )
            for buffer, items in zip((symbols, window_masks, placements), encoded):
                buffer.append(items)
            chunk_offsets.append((symbols.length, placements.length))
    repeated_masks = _find_repeated_windows(
        symbols.array(), window_masks.array(), window, spill
    )
    for (start, first_row), (end, end_row) in zip(chunk_offsets, chunk_offsets[1:]):
        chunk_placements = placements.read(first_row, end_row)
        has_copies = np.repeat(
            chunk_placements["copied"],
            np.diff(chunk_placements["start"] // SYMBOL_BYTES, append=end - start),
        )
        is_repeated = np.unpackbits(
            repeated_masks[start:end] | window_masks.read(start, end) * has_copies
        ).view(bool)
        run_bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ) - (SYMBOL_BYTES - 1)
        run_placements = chunk_placements[
            np.searchsorted(chunk_placements["start"], run_bounds[::2], "right") - 1
        ]
        yield pa.record_batch(
            {
                "digest": pa.array(run_placements["digest"].tolist(), pa.binary()),
                "first": run_bounds[::2] - run_placements["start"],
                "last": run_bounds[1::2] - 1 - run_placements["start"],
            }
        )


def _encode_segments(
    segments: pa.RecordBatch, texts: list[bytes], window: int
) -> tuple[np.ndarray, ...]:
    """Encode each segment once per alignment phase and return the symbols, window bitmasks and placements."""
    rows, phases = np.nonzero(
        segments["phases"].to_numpy()[:, None] >> np.arange(SYMBOL_BYTES) & 1
    )
    lengths = np.array([len(text) for text in texts])[rows]
    left_pad = -phases % SYMBOL_BYTES
    right_pad = SYMBOL_BYTES - (left_pad + lengths) % SYMBOL_BYTES
    row_padding = zip(rows.tolist(), left_pad.tolist(), right_pad.tolist())
    data = b"".join(
        [
            _PADDING * left + texts[row] + _PADDING * right
            for row, left, right in row_padding
        ]
    )
    run_lengths = np.column_stack(
        [left_pad, lengths - window + 1, window - 1 + right_pad]
    ).ravel()
    is_window_start = np.repeat(np.tile([False, True, False], len(rows)), run_lengths)
    placements = np.empty(len(rows), _PLACEMENT_DTYPE)
    placements["digest"] = np.frombuffer(
        b"".join(segments["digest"].to_pylist()), "V16"
    )[rows]
    placements["start"] = (
        lengths_to_offsets(left_pad + lengths + right_pad)[:-1] + left_pad
    )
    placements["copied"] = segments["copies"].to_numpy()[rows] > 1
    return (
        np.frombuffer(data, ">u8"),
        np.packbits(np.roll(is_window_start, SYMBOL_BYTES - 1)),
        placements,
    )


def _find_repeated_windows(
    symbols: np.ndarray, window_masks: np.ndarray, window: int, spill: SpillManager
) -> np.ndarray:
    repeated_masks = spill.array(len(symbols), np.uint8)
    for positions, lcp in _iter_lcp_intervals(
        symbols, window - SYMBOL_BYTES + 1, spill
    ):
        prev_reversed = symbols[positions - 1].byteswap()
        valid_masks = window_masks[positions]
        prev_order = np.argsort(prev_reversed)
        prev_lcp = np.append(
            0,
            _common_prefix_bytes(
                prev_reversed[prev_order[1:]], prev_reversed[prev_order[:-1]]
            ),
        )
        lead_ids = np.empty_like(prev_order)
        match_masks = np.zeros_like(valid_masks)
        for lead in range(SYMBOL_BYTES):
            lead_ids[prev_order] = np.cumsum(prev_lcp < lead)
            valid_indices = np.flatnonzero(valid_masks >> lead & 1)
            window_keys = (
                np.cumsum(lcp < window - lead) * (len(lead_ids) + 1) + lead_ids
            )[valid_indices]
            key_order = np.argsort(window_keys, kind="stable")
            is_first = is_run_start(window_keys[key_order])
            match_masks[
                valid_indices[key_order[~(is_first & np.roll(is_first, -1))]]
            ] |= (1 << lead)
        repeated_masks[positions] = match_masks
    return repeated_masks


def _iter_lcp_intervals(
    symbols: np.ndarray, min_lcp: int, spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield complete suffix array intervals that share at least ``min_lcp`` bytes, with their LCP lengths in bytes."""
    suffix_array, lcp_array = sort_suffixes(symbols, spill)
    positions = suffix_array[:1]
    lcp = np.zeros(1, np.int64)
    for start, end in spill.chunks(len(suffix_array) - 1):
        previous = suffix_array[start:end]
        current = suffix_array[1:][start:end]
        symbol_lcp = lcp_array[1:][start:end]
        extra_bytes = _common_prefix_bytes(
            symbols.take(previous + symbol_lcp, mode="clip"),
            symbols[current + symbol_lcp],
        )
        positions = np.concatenate([positions, current])
        lcp = np.concatenate(
            [
                lcp,
                SYMBOL_BYTES * symbol_lcp
                + extra_bytes * (previous + symbol_lcp < len(symbols)),
            ]
        )
        extends_interval = lcp >= min_lcp
        n_complete = (
            len(positions)
            if end == len(suffix_array) - 1
            else np.flatnonzero(~extends_interval)[-1]
        )
        interval_indices = np.flatnonzero(
            (extends_interval | np.roll(extends_interval, -1))[:n_complete]
        )
        if len(interval_indices):
            yield positions[interval_indices], lcp[interval_indices]
        positions = positions[n_complete:]
        lcp = lcp[n_complete:]


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return SYMBOL_BYTES - np.searchsorted(_BYTE_LIMITS, left ^ right, "right")
