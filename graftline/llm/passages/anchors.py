"""Split texts into overlapping segments so that identical windows always land in segments with the same anchor.

A window is a substring of the minimum repeat length. Its anchor is its minimizer, the shorter substring with the
smallest hash (Schleimer et al., "Winnowing", SIGMOD 2003), which depends only on the window's content. A segment holds
consecutive windows with the same anchor. Hash collisions only put anchors in the same shard and never affect results.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from graftline.llm.arrays import (
    expand_counts,
    is_run_start,
    lengths_to_offsets,
    chunk_texts,
)

# Suffixes are sorted as strings of 64-bit symbols, aligned at the anchor.
SYMBOL_BYTES = 8

# The anchor never changes in periodic text, so segments are also capped at about this many windows.
_MAX_WINDOWS = 2048
_HASH_BASE = 0x9E3779B97F4A7C15
_STEP = 2**15


def segment_batches(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segment locations for rows of ``owner``, ``copies`` and ``data``.

    ``n_anchors`` is the number of anchor positions across a segment's windows. ``phases`` has bit ``i`` set if one of
    those positions has byte offset ``i`` within the segment, modulo ``SYMBOL_BYTES``.
    """
    powers = np.cumprod(np.full(_STEP + window, _HASH_BASE, np.uint64))
    inverse_powers = (
        np.cumprod(np.full(_STEP + window, pow(_HASH_BASE, -1, 2**64), np.uint64))
        * powers[0]
    )
    for batch in batches:
        for first_row, texts in chunk_texts(batch["data"]):
            data = b"".join(texts)
            if len(data) < window:
                continue
            text_offsets = lengths_to_offsets([len(text) for text in texts])
            starts, positions, hashes = _find_anchors(
                np.frombuffer(data, np.uint8), window, anchor, powers, inverse_powers
            )
            text_ids = np.searchsorted(text_offsets, positions, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(data)),
                text_offsets[text_ids + 1] - window + 1,
            )
            starts = np.maximum(starts, text_offsets[text_ids])
            in_bounds = starts < ends
            text_ids, starts, ends, positions, hashes = (
                values[in_bounds]
                for values in (text_ids, starts, ends, positions, hashes)
            )
            if not len(text_ids):
                continue
            first_runs, phases = _merge_runs(
                is_run_start(text_ids, hashes), starts, positions
            )
            text_ids, starts, ends = (
                text_ids[first_runs],
                starts[first_runs],
                np.maximum.reduceat(ends, first_runs) + window - 1,
            )
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(first_row + text_ids),
                    "copies": batch["copies"].take(first_row + text_ids),
                    "start": (starts - text_offsets[text_ids]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "phases": phases.astype(np.int32),
                    "n_anchors": np.diff(first_runs, append=len(positions)).astype(
                        np.int32
                    ),
                    "anchor": hashes[first_runs].view(np.int64),
                    "digest": [
                        xxh3_128_digest(data[start:end])
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                }
            )


def cut_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``wanted`` segments and add their slices of ``data``, given by ``start`` and ``length``."""
    for batch in batches:
        for first_row, texts in chunk_texts(batch["data"]):
            segment_lists = batch["wanted"][first_row : first_row + len(texts)]
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            row_indices, _ = expand_counts(segment_lists.value_lengths().to_numpy())
            locations = zip(
                row_indices.tolist(),
                segments["start"].to_pylist(),
                segments["length"].to_pylist(),
            )
            data = [
                texts[row][start : start + length] for row, start, length in locations
            ]
            yield segments.append_column("data", pa.array(data))


def _find_anchors(
    data: np.ndarray,
    window: int,
    anchor: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the first window, anchor position and anchor hash of each run of windows sharing an anchor position."""
    runs, n_candidates = [], window - anchor + 1
    position_mask = np.uint64(2 ** len(powers).bit_length() - 1)
    for offset in range(0, len(data) - window + 1, _STEP):
        chunk = data[offset : offset + _STEP + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[anchor:] - prefix_sums[:-anchor]) * inverse_powers[
            : len(chunk) - anchor + 1
        ]
        # Store the position in the low bits so that ties resolve to the leftmost hash.
        minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            shift = min(width, n_candidates - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        starts = np.flatnonzero(is_run_start(minima))
        positions = (minima[starts] & position_mask).astype(np.int64)
        runs.append((offset + starts, offset + positions, hashes[positions]))
    starts, positions, hashes = map(np.concatenate, zip(*runs))
    is_new_position = is_run_start(positions)
    return starts[is_new_position], positions[is_new_position], hashes[is_new_position]


def _merge_runs(
    is_new_anchor: np.ndarray, starts: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive runs with the same anchor into segments. Return each segment's first run index and phases."""
    windows_since_change = starts - starts[is_new_anchor][np.cumsum(is_new_anchor) - 1]
    is_segment_start = is_new_anchor | is_run_start(
        windows_since_change // _MAX_WINDOWS
    )
    first_runs = np.flatnonzero(is_segment_start)
    phase = (
        positions - starts[first_runs][np.cumsum(is_segment_start) - 1]
    ) % SYMBOL_BYTES
    return first_runs, np.bitwise_or.reduceat(1 << phase, first_runs)
