"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (ALENEX 2013). A suffix is
*S-type* (``rising``) if it is smaller than the next one, otherwise *L-type*. An S-type suffix that follows an L-type
one is *leftmost S-type*, or LMS (``valleys``). Given the sorted LMS suffixes, an ascending pass sorts the L-type
suffixes and a descending pass sorts the S-type ones: each suffix popped from the priority queue pushes the preceding
suffix, with its LCP. The LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced text.

Each pass pops one block of symbols at a time so that the work is vectorized with NumPy.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from graftline.llm.arrays import expand_counts, is_run_start
from graftline.llm.passages.spill import (
    DiskQueue,
    SpillManager,
    AppendOnlyArray,
    index_dtype,
)

# Suffix positions, and each suffix's LCP length with the previous entry.
Suffixes = tuple[np.ndarray, np.ndarray]

_SAMPLES_PER_BLOCK = 32


def sort_suffixes(symbols: np.ndarray, spill: SpillManager) -> Suffixes:
    """Return the suffix array and LCP array of an integer array."""
    positions, lcp = _induced_sort(*_dense_rank_symbols(symbols, spill), spill)
    return positions[1:], lcp[1:]


def _induced_sort(symbols: np.ndarray, n_symbols: int, spill: SpillManager) -> Suffixes:
    """Sort the suffixes of a text over ``range(n_symbols)`` that ends in a unique 0 sentinel."""
    end = len(symbols)
    positions = spill.array(end, index_dtype(end))
    lcp = spill.array(end + 1, index_dtype(end))
    if n_symbols == end:
        for start, stop in spill.chunks(end):
            positions[symbols[start:stop]] = np.arange(start, stop)
        return positions, lcp[:-1]
    text = _RecursionLevel(symbols, n_symbols, spill)
    reduced_suffixes = _induced_sort(*text.valley_names(), spill)
    positions[0] = end - 1
    for positions_desc, lcp_desc in text.induce(
        text.sorted_valleys(*reduced_suffixes), with_common=True
    ):
        start = end - len(positions_desc)
        positions[start:end], lcp[start + 1 : end + 1] = (
            positions_desc[::-1],
            lcp_desc[::-1],
        )
        end = start
    return positions, lcp[:-1]


def _assign_blocks(symbols: np.ndarray, spill: SpillManager) -> tuple[np.ndarray, int]:
    """Range-partition the symbols into blocks. Return each position's block id and the number of blocks.

    Even blocks hold a range of symbols whose suffixes fit in memory. Odd blocks hold one symbol of any frequency.
    """
    n_ranges = -(-len(symbols) // spill.memory)
    sample = symbols[
        np.random.default_rng(0).integers(
            max(len(symbols), 1), size=n_ranges * _SAMPLES_PER_BLOCK
        )
    ]
    splitters = np.unique(np.sort(sample)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK])
    n_blocks = 2 * len(splitters) + 1
    blocks = spill.array(len(symbols), np.min_scalar_type(2 * n_blocks))
    for start, end in spill.chunks(len(symbols) if len(splitters) else 0):
        range_ids = np.searchsorted(splitters, symbols[start:end])
        blocks[start:end] = 2 * range_ids + (
            splitters.take(range_ids, mode="clip") == symbols[start:end]
        )
    return blocks, n_blocks


def _dense_rank_symbols(
    symbols: np.ndarray, spill: SpillManager
) -> tuple[np.ndarray, int]:
    """Return the symbols' 1-based dense ranks followed by a 0 sentinel, and the resulting alphabet size."""
    blocks, n_blocks = _assign_blocks(symbols, spill)
    dtype = index_dtype(len(symbols))
    queue = DiskQueue(spill, dtype)
    ranks = spill.array(len(symbols) + 1, dtype)
    n_ranks = 0
    for start, end in spill.chunks(len(symbols)):
        queue.push(
            blocks[start:end], np.arange(start, end), np.zeros(end - start, np.int64)
        )
    prev_symbol = None
    for block in range(n_blocks):
        while queue.has(block):
            positions, _ = queue.pop(block, spill.memory if block % 2 else np.inf)
            positions = positions[np.argsort(symbols[positions])]
            is_new = is_run_start(symbols[positions])
            is_new[0] = symbols[positions[0]] != prev_symbol
            ranks[positions] = n_ranks + np.cumsum(is_new)
            n_ranks = n_ranks + int(is_new.sum())
            prev_symbol = symbols[positions[-1]]
    return ranks, n_ranks + 1


class _RecursionLevel:
    """One level of the recursion. ``repeats`` holds the length of the run of equal symbols from each position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, spill: SpillManager):
        self.symbols = symbols
        self.n_symbols = n_symbols
        self.spill = spill
        self.blocks, self.n_blocks = _assign_blocks(symbols, spill)
        self.index = index_dtype(len(symbols))
        last = len(symbols) - 1
        self.repeats = spill.array(last + 1, np.int32)
        self.rising = spill.array(last + 1, bool)
        self.repeats[last], self.rising[last] = 1, True
        for start, end in spill.chunks(last, backwards=True):
            positions = np.arange(start, end)
            changes = np.where(
                symbols[start:end] != symbols[start + 1 : end + 1],
                positions + 1,
                end + self.repeats[end],
            )
            next_change = np.minimum.accumulate(changes[::-1])[::-1]
            self.repeats[start:end] = next_change - positions
            self.rising[start:end] = symbols[start:end] < symbols[next_change]
        lms_positions = AppendOnlyArray(spill, self.index)
        for start, end in spill.chunks(last):
            lms_positions.append(
                start
                + 1
                + np.flatnonzero(
                    self.rising[start + 1 : end + 1] > self.rising[start:end]
                )
            )
        self.valleys = lms_positions.array()

    def match(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        limit: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the LCP lengths of pairs of distinct suffixes, comparing one run of equal symbols at a time."""
        limit = np.full(len(left_starts), len(self.symbols)) if limit is None else limit
        lcp = np.zeros(len(left_starts), np.int64)
        active = np.flatnonzero(limit)
        while len(active):
            left = left_starts[active] + lcp[active]
            right = right_starts[active] + lcp[active]
            matching = np.flatnonzero(self.symbols[left] == self.symbols[right])
            active = active[matching]
            lcp[active] += np.minimum(
                self.repeats[left[matching]], self.repeats[right[matching]]
            )
            active = active[lcp[active] < limit[active]]
        return np.minimum(lcp, limit)

    def valley_names(self) -> tuple[np.ndarray, int]:
        """Return the reduced text, which holds the name (rank) of each LMS substring, and its alphabet size."""
        lms_positions, spill = self.valleys, self.spill
        lms_lookup = spill.array(len(self.symbols) // 2 + 1, self.index)
        names = spill.array(len(lms_positions), self.index)
        for start, end in spill.chunks(len(lms_positions)):
            lms_lookup[lms_positions[start:end] // 2] = np.arange(start, end)
        unsorted_lms = (
            (lms_positions[start:end], np.zeros(end - start, np.int64))
            for start, end in spill.chunks(len(lms_positions))
        )
        n_names = 0
        prev_position = lms_positions[-1]
        prev_length = 0
        for positions, _ in self.induce(unsorted_lms, with_common=False):
            positions = positions[self.rising[positions] > self.rising[positions - 1]]
            if len(positions):
                lms_indices = lms_lookup[positions // 2]
                lengths = lms_positions[lms_indices + 1] - positions + 1
                match_limit = lengths * (lengths == _shift_right(lengths, prev_length))
                is_new = (
                    self.match(
                        positions, _shift_right(positions, prev_position), match_limit
                    )
                    < lengths
                )
                names[lms_indices] = n_names + np.cumsum(is_new)
                n_names = n_names + int(is_new.sum())
                prev_position = positions[-1]
                prev_length = lengths[-1]
        for start, end in spill.chunks(len(lms_positions) - 1):
            names[start:end] = n_names + 1 - names[start:end]
        return names, n_names + 1

    def sorted_valleys(
        self, reduced_sa: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix and LCP arrays back to sorted LMS positions and LCP lengths in symbols."""
        yield self.valleys[-1:], np.zeros(1, np.int64)
        for start, end in self.spill.chunks(len(reduced_sa) - 1):
            prev_indices = reduced_sa[start:end]
            indices = reduced_sa[1:][start:end]
            n_shared = reduced_lcp[1:][start:end]
            positions = self.valleys[indices]
            mismatch_starts = self.valleys[indices + n_shared]
            yield positions, mismatch_starts - positions + self.match(
                mismatch_starts, self.valleys[prev_indices + n_shared]
            )

    def induce(
        self, lms_suffixes: Iterable[Suffixes], with_common: bool
    ) -> Iterator[Suffixes]:
        """Return all suffixes except the sentinel, in the descending order induced by the order of the LMS suffixes."""
        l_positions = AppendOnlyArray(self.spill, self.index)
        l_lcp = AppendOnlyArray(self.spill, self.index)
        for positions, lcp in _InductionPass(self, False, with_common).run(
            lms_suffixes
        ):
            is_l_type = ~self.rising[positions]
            l_positions.append(positions[is_l_type])
            l_lcp.append(lcp[is_l_type])
        l_lcp.append(np.zeros(1))
        chunks = self.spill.chunks(l_positions.length, backwards=True)
        seeds = (
            (l_positions.read(start, end)[::-1], l_lcp.read(start + 1, end + 1)[::-1])
            for start, end in chunks
        )
        return _InductionPass(self, True, with_common).run(seeds)


class _InductionPass:
    """One pass over the blocks: ascending to induce the L-type suffixes, or descending to induce the S-type ones."""

    def __init__(self, text: _RecursionLevel, descending: bool, with_common: bool):
        self._text = text
        self._downwards = descending
        self._with_common = with_common
        self._queue = DiskQueue(text.spill, text.index)
        # Suffixes get logical timestamps from 1 as they are dequeued. Each symbol records when it was last induced.
        self._clock = 1
        self._previous = np.zeros(0, np.int64)
        self._induced_at = text.spill.array(
            text.n_symbols if with_common else 0, text.index
        )
        # Monotonic stack: an earlier LCP can be the minimum since a timestamp only if it is smaller than all later ones.
        self._low_times = np.zeros(0, np.int64)
        self._lows = np.zeros(0, np.int64)

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the seeds merged with all the suffixes they induce. Seeds must arrive in this pass's sort order."""
        queue = self._queue
        batch_size = self._text.spill.memory
        for positions, lcp in seeds:
            queue.push(self._priority(positions) + 1, positions, lcp)
        for block in range(self._text.n_blocks):
            induced_priority = 2 * block
            seed_priority = 2 * block + 1
            while queue.has(induced_priority) or queue.has(seed_priority):
                if block % 2:
                    pending = queue.pop(induced_priority, batch_size)
                    yield self._visit(
                        pending,
                        queue.pop(seed_priority, 0 if len(pending[0]) else batch_size),
                        whole_block=False,
                    )
                else:
                    yield self._visit(
                        queue.pop(induced_priority),
                        queue.pop(seed_priority),
                        whole_block=True,
                    )

    def _priority(self, positions: np.ndarray) -> np.ndarray:
        blocks = self._text.blocks[positions]
        return 2 * (self._text.n_blocks - 1 - blocks if self._downwards else blocks)

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._text.symbols[positions] * np.int64(-1 if self._downwards else 1)

    def _induces(self, positions: np.ndarray) -> np.ndarray:
        return (positions > 0) & (self._text.rising[positions - 1] == self._downwards)

    def _chain_lengths(self, roots: np.ndarray) -> np.ndarray:
        """Count the consecutive suffixes that each root induces within its own block."""
        blocks = self._text.blocks
        lengths = np.zeros(len(roots), np.int64)
        active = np.arange(len(roots))
        while len(active):
            heads = roots[active] - lengths[active]
            active = active[
                self._induces(heads) & (blocks[heads - 1] == blocks[roots[0]])
            ]
            lengths[active] += 1
        return lengths

    def _visit(self, pending: Suffixes, seeds: Suffixes, whole_block: bool) -> Suffixes:
        """Sort the dequeued suffixes with the chains they induce in this block, and enqueue the other induced ones."""
        n_pending = len(pending[0])
        symbol_order = np.concatenate(
            [
                _stable_argsort(self._key(pending[0])),
                n_pending + _stable_argsort(self._key(seeds[0])),
            ]
        )
        roots, root_lcp = (
            np.concatenate(columns)[symbol_order] for columns in zip(pending, seeds)
        )
        lengths = (
            self._chain_lengths(roots)
            if whole_block
            else np.zeros(len(roots), np.int64)
        )
        root_ids, head_distance = expand_counts(lengths + 1)
        root_distance = lengths[root_ids] - head_distance
        positions = roots[root_ids] - root_distance
        # Break ties between equal symbols: pending suffixes first, then those induced here, then the seeds.
        tiebreaker = np.where(
            root_distance > 0, n_pending, root_ids + (root_ids >= n_pending)
        )
        order = _sort_chains(self._key(positions) * (len(roots) + 1) + tiebreaker)
        positions = positions[order]
        lcp = np.zeros(len(order), np.int64)
        if self._with_common:
            lcp = self._common_prefixes(
                positions, root_ids[order], root_distance[order], root_lcp, n_pending
            )
        self._push(
            positions,
            lcp,
            np.flatnonzero((head_distance[order] == 0) & self._induces(positions)),
        )
        return positions, lcp

    def _common_prefixes(
        self,
        positions: np.ndarray,
        root_ids: np.ndarray,
        root_distance: np.ndarray,
        root_lcp: np.ndarray,
        n_pending: int,
    ) -> np.ndarray:
        """Compute the LCP of adjacent suffixes by direct comparison, adding their roots' LCP if they match that far."""
        text, is_seed = self._text, root_ids >= n_pending
        is_aligned = (root_distance[1:] == root_distance[:-1]) & (
            is_seed[1:] == is_seed[:-1]
        )
        limit = np.where(is_aligned, root_distance[1:], len(text.symbols))
        lcp = text.match(positions[:-1], positions[1:], limit)
        at_limit = np.flatnonzero(lcp == limit)
        lcp[at_limit] += _range_minima(
            root_lcp, root_ids[at_limit] + 1, root_ids[at_limit + 1] + 1
        )
        first_lcp = (
            root_lcp[root_ids[0]]
            or text.match(self._previous, positions[: len(self._previous)]).sum()
        )
        self._previous = positions[-1:]
        return np.concatenate([[first_lcp], lcp])

    def _push(
        self, positions: np.ndarray, lcp: np.ndarray, inducers: np.ndarray
    ) -> None:
        """Enqueue the suffixes that start one position before ``positions[inducers]``.

        The LCP of two consecutive entries with the same first symbol is 1 plus the minimum LCP between their inducers.
        """
        induced_lcp = np.zeros(len(inducers), np.int64)
        if self._with_common:
            inducers = inducers[
                _stable_argsort(self._text.symbols[positions[inducers] - 1])
            ]
            symbols = self._text.symbols[positions[inducers] - 1]
            timestamps = np.concatenate(
                [self._low_times, self._clock + np.arange(len(positions))]
            )
            values = np.concatenate([self._lows, lcp])
            ends = len(self._lows) + inducers + 1
            run_starts = np.flatnonzero(is_run_start(symbols))
            last_induced_at = self._induced_at[symbols[run_starts]]
            starts = _shift_right(ends, 0)
            starts[run_starts] = np.searchsorted(
                self._low_times, last_induced_at, "right"
            )
            induced_lcp = 1 + _range_minima(values, starts, ends)
            induced_lcp[run_starts[last_induced_at == 0]] = 0
            run_ends = np.roll(run_starts - 1, -1)
            self._induced_at[symbols[run_ends]] = self._clock + inducers[run_ends]
            is_minimum = np.append(
                values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1], True
            )
            self._low_times, self._lows, self._clock = (
                timestamps[is_minimum],
                values[is_minimum],
                self._clock + len(positions),
            )
        self._queue.push(
            self._priority(positions[inducers] - 1),
            positions[inducers] - 1,
            induced_lcp,
        )


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values])[:-1]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` by packing indices into the keys and using NumPy's much faster plain sort."""
    index_bits = len(keys).bit_length()
    return np.sort((keys.astype(np.int64) << index_bits) + np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _sort_chains(keys: np.ndarray) -> np.ndarray:
    """Argsort items by key, then by the following keys, using prefix doubling. Every chain must end in a unique key."""
    order = np.argsort(keys)
    items = order
    keys = keys[order]
    slots = np.arange(len(order))
    ranks = np.empty_like(order)
    step = 1
    while len(items):
        is_group_start = is_run_start(keys)
        ranks[items] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        items, slots = items[tied], slots[tied]
        keys = ranks[items] * len(order) + ranks[items + step]
        key_order = np.argsort(keys)
        items = items[key_order]
        keys = keys[key_order]
        step = 2 * step
        order[slots] = items
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    ).astype(np.int64)
