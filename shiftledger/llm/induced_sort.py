"""Build the suffix array and LCP array of one shard with external-memory induced sorting (SA-IS).

See Nong et al., *Two Efficient Algorithms for Linear Time Suffix Array Construction* (2011), and
Bingmann et al., *Inducing Suffix and LCP Arrays in External Memory* (2013).

A suffix is *S-type* (small) if it sorts before the next suffix, and *L-type* otherwise. An S-type
suffix that follows an L-type one is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an
ascending pass over a priority queue induces the order of the L-type suffixes, and a descending pass
that of the S-type ones. The LMS suffixes themselves are sorted by ranking the LMS substrings and
recursively sorting the reduced text of those ranks. LCP is the longest common prefix length.
Queues and arrays are disk-backed and processed in batches.
"""

from __future__ import annotations

import numpy as np

from shiftledger.llm.spill import DiskQueue, Workspace

# Fields of a queued tuple: the suffix's start position, the rank of the suffix that induced it,
# and, for a seed, its LCP with the previous seed.
_POSITION, _INDUCER, _COMMON = range(3)
_SEED = -1
# Symbols are compared eight bytes at a time, so each text is padded with this many extra symbols.
_PADDING = 4

# Symbols are grouped into this many ranges, unless that makes them tiny or larger than a batch.
_RANGES = 32
_LEAST_RANGE = 8192
_SAMPLES_PER_RANGE = 32


def build_suffix_array(
    data: np.ndarray, max_lcp: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and each suffix's LCP with its predecessor.

    LCP values are capped at ``max_lcp`` bytes.
    """
    if not len(data):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    text = workspace.zeros(len(data) + 1 + _PADDING, np.int16)
    for chunk in workspace.slices(len(data)):
        text[chunk] = data[chunk].astype(np.int16) + 1
    positions, lcp = _RecursionLevel(text, 257, max_lcp, workspace).sort()
    return positions[1:], lcp[1:]


class _RecursionLevel:
    """One level of the SA-IS recursion, over a text that ends in a unique zero sentinel."""

    def __init__(
        self, padded: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
    ):
        self.text = padded[:-_PADDING]
        self.limit = max_lcp
        self.workspace = workspace
        self.words = np.ndarray(len(self.text), "<u8", padded, strides=padded.strides)
        self.index_type = np.int32 if len(padded) < 2**30 else np.int64
        self.small = self._small_suffixes()
        self.range_of, self.single_symbol = self._symbol_ranges(alphabet_size)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array of this level's text."""
        chunks = self.workspace.slices(len(self.text))
        lms = self._valleys_among(
            np.arange(chunk.start, chunk.stop) for chunk in chunks
        )
        return self._induce(self._sorted_valleys(lms), with_common=True)

    def common_prefix(self, left: np.ndarray, right: np.ndarray, max_lcp) -> np.ndarray:
        """Compare pairs of distinct suffixes directly and return their LCPs, up to ``max_lcp``."""
        max_lcp = np.broadcast_to(max_lcp, len(left))
        lengths = np.zeros(len(left), np.int64)
        active, offset = np.flatnonzero(max_lcp > 0), 0
        while len(active):
            words = self.words[offset:]
            difference = words[left.take(active)] ^ words[right.take(active)]
            equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
            lengths[active] = offset + equal_bits.astype(np.int64) // (
                8 * self.text.itemsize
            )
            offset += 8 // self.text.itemsize
            active = active.compress((difference == 0) & (max_lcp[active] > offset))
        return np.minimum(lengths, max_lcp)

    def _sorted_valleys(self, lms: np.ndarray):
        """Yield batches of LMS positions in suffix order, with their LCP values."""
        ranks, n_ranks = self._names(lms)
        chunks = self.workspace.slices(len(lms))
        if n_ranks < len(lms):
            order, reduced_lcp = _RecursionLevel(
                ranks, n_ranks, self.limit, self.workspace
            ).sort()
        else:
            order = self.workspace.zeros(len(lms), self.index_type)
            reduced_lcp = self.workspace.zeros(len(lms), np.uint8)
            for chunk in chunks:
                order[ranks[chunk]] = np.arange(chunk.start, chunk.stop)
        yield lms[order[:1]], 0
        for chunk in self.workspace.slices(len(lms) - 1):
            previous = order[:-1][chunk]
            current = order[1:][chunk]
            n_shared = reduced_lcp[1:][chunk]
            tail_start = lms[current + n_shared]
            lcp = np.minimum(tail_start - lms[current], self.limit)
            tail_lcp = self.common_prefix(
                lms[previous + n_shared], tail_start, self.limit - lcp
            )
            yield lms[current], lcp + tail_lcp

    def _names(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        chunks = self.workspace.slices(len(lms))
        positions, _ = self._induce(
            ((lms[chunk], 0) for chunk in chunks), with_common=False
        )
        sorted_lms = self._valleys_among(
            positions[c] for c in self.workspace.slices(len(positions))
        )
        # LMS positions are at least two apart, so position // 2 is a unique index.
        lms_index = self.workspace.zeros(len(self.text) // 2 + 1, self.index_type)
        for chunk in chunks:
            lms_index[lms[chunk] // 2] = np.arange(chunk.start, chunk.stop)

        ranks = self.workspace.zeros(len(lms) + _PADDING, self.index_type)
        last_rank = 0
        for chunk in self.workspace.slices(len(lms) - 1):
            starts = sorted_lms[chunk.start : chunk.stop + 1]
            indices = lms_index[starts // 2]
            lengths = lms.take(indices + 1, mode="clip") - starts + 1
            max_lcp = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
            differs = self.common_prefix(starts[:-1], starts[1:], max_lcp) < lengths[1:]
            ranks[indices[1:]] = last_rank + np.cumsum(differs)
            last_rank += int(differs.sum())
        return ranks, last_rank + 1

    def _induce(self, seeds, with_common: bool) -> tuple[np.ndarray, np.ndarray]:
        """Induce L-type suffixes from the LMS seeds (ascending), then S-type ones (descending)."""
        ascending_pass = _InductionPass(self, False, with_common)
        for positions, lcp in seeds:
            ascending_pass.seed(positions, lcp)
        positions, lcp = ascending_pass.run()

        descending_pass = _InductionPass(self, True, with_common)
        for chunk in reversed(self.workspace.slices(len(positions))):
            l_type_rows = np.flatnonzero(~self.small[positions[chunk]])[::-1]
            descending_pass.seed(
                positions[chunk][l_type_rows], lcp[1:][chunk][l_type_rows]
            )
        descending_pass.seed(positions[:1], 0)
        positions, lcp = descending_pass.run()
        return positions[::-1], lcp[:0:-1]

    def _small_suffixes(self) -> np.ndarray:
        is_s_type = self.workspace.zeros(len(self.text), bool)
        is_s_type[-1] = True
        for chunk in reversed(self.workspace.slices(len(self.text) - 1)):
            current = self.text[chunk]
            following = self.text[1:][chunk]
            # A run of equal symbols takes its type from the first different symbol after it.
            ends = np.flatnonzero(current != following)
            types = np.append(current[ends] < following[ends], is_s_type[chunk.stop])
            is_s_type[chunk] = np.repeat(
                types, np.diff(ends, prepend=-1, append=len(current) - 1)
            )
        return is_s_type

    def _valleys_among(self, batches) -> np.ndarray:
        lms = self.workspace.zeros(len(self.text) // 2 + 1, self.index_type)
        count = 0
        for positions in batches:
            found = positions.compress(
                self.small.take(positions) > self.small.take(positions - 1)
            )
            lms[count : count + len(found)] = found
            count += len(found)
        return lms[:count]

    def _symbol_ranges(self, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition the alphabet into single symbols and ranges whose suffixes fit in a batch."""
        size = len(self.text)
        n_ranges = max(
            min(_RANGES, size // _LEAST_RANGE), 2 * size // self.workspace.batch
        )
        positions = np.random.default_rng(0).integers(
            size, size=n_ranges * _SAMPLES_PER_RANGE
        )
        sample = np.sort(self.text[positions])[:: _SAMPLES_PER_RANGE // 2]
        frequent = sample[1:][sample[1:] == sample[:-1]]
        edges = np.unique(
            np.concatenate(([0, alphabet_size], sample[::2], frequent, frequent + 1))
        )
        range_ids = self.workspace.zeros(
            alphabet_size, np.min_scalar_type(2 * len(edges))
        )
        for range_id, (start, end) in enumerate(zip(edges, edges[1:])):
            range_ids[start:end] = range_id
        return range_ids, np.diff(edges) == 1


class _InductionPass:
    """Pops suffixes from a priority queue and pushes the suffix starting one position earlier.

    A priority is twice the index of the symbol range in pass order, plus one for seeds, which sort
    after the induced suffixes with the same first symbol.
    """

    def __init__(self, level: _RecursionLevel, falling: bool, with_common: bool):
        self.level = level
        self.falling = falling
        self.with_common = with_common
        self.queue = DiskQueue(level.workspace, (level.index_type, 3))
        self.positions = level.workspace.zeros(len(level.text), level.index_type)
        self.common = _RangeMinima(len(level.text) + 1, level.limit, level.workspace)
        self.count = 0
        self.last = self._tuples(np.zeros(1, level.index_type), _SEED, 0)

    def seed(self, positions: np.ndarray, lcp) -> None:
        """Enqueue suffixes whose relative order is already known."""
        self.queue.push(
            self._priorities(positions) + 1, self._tuples(positions, _SEED, lcp)
        )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix positions in pass order, and their LCP values with a trailing zero."""
        single_symbol = self.level.single_symbol[:: -1 if self.falling else 1]
        for priority in self.queue.lowest():
            if single_symbol[priority // 2]:
                self._emit(self.queue.pop(priority), priority)
            else:
                base_priority = priority - priority % 2
                self._emit(self._whole_range(base_priority), base_priority + 1)
        return self.positions[: self.count], self.common.values[: self.count + 1]

    def _whole_range(self, priority: int) -> np.ndarray:
        """Pop and sort a symbol range's tuples, including those they induce within that range."""
        queued, seeds = (
            self.queue.pop(p, whole=True) for p in (priority, priority + 1)
        )
        frontiers = [np.concatenate((queued, seeds))]
        parents = []
        size = 0
        while len(frontiers[-1]):
            rows, preceding = self._induced(frontiers[-1][:, _POSITION])
            in_range = np.flatnonzero(self._priorities(preceding) == priority)
            parents.append(size + rows[in_range])
            size += len(frontiers[-1])
            frontiers.append(self._tuples(preceding[in_range], 0, 0))
        tuples = np.concatenate(frontiers)
        parent = np.concatenate(parents)
        n_popped = len(frontiers[0])

        # Sort order within a symbol: queued tuples, newly induced ones by parent rank, then seeds.
        symbols = self.level.text.take(tuples[:, _POSITION]).astype(np.int64)
        symbol_keys = (-symbols if self.falling else symbols) * 3 * size
        keys = symbol_keys + np.arange(size)
        keys[len(queued) : n_popped] += 2 * size
        order = np.argsort(keys)
        rank = np.empty(size, np.int64)
        while True:
            rank[order] = np.arange(size)
            updated_keys = symbol_keys[n_popped:] + size + rank[parent]
            if np.array_equal(keys[n_popped:], updated_keys):
                break
            keys[n_popped:] = updated_keys
            order = order[np.argsort(keys[order], kind="stable")]
        tuples[n_popped:, _INDUCER] = self.count + rank[parent]
        return tuples.take(order, axis=0)

    def _emit(self, tuples: np.ndarray, min_priority: int) -> None:
        """Output the tuples and enqueue the suffixes they induce at or above ``min_priority``."""
        positions = tuples[:, _POSITION]
        self.positions[self.count : self.count + len(tuples)] = positions
        if self.with_common:
            self.common.extend(self._common_prefixes(tuples))
        rows, preceding = self._induced(positions)
        priorities = self._priorities(preceding)
        pending = np.flatnonzero(priorities >= min_priority)
        induced = self._tuples(preceding[pending], self.count + rows[pending], 0)
        self.queue.push(priorities[pending], induced)
        self.count += len(tuples)
        self.last = tuples[-1:]

    def _common_prefixes(self, tuples: np.ndarray) -> np.ndarray:
        """Compute LCPs of adjacent suffixes: 1 + their inducers' LCP if the first symbols match."""
        positions, inducers, seed_lcp = np.concatenate((self.last, tuples)).T
        symbols = self.level.text.take(positions)
        same_symbol = symbols[1:] == symbols[:-1]
        same_symbol[0] &= self.count > 0
        lcp = seed_lcp[1:] * same_symbol

        previous_inducer = inducers[:-1]
        inducer = inducers[1:]
        inducer_emitted = (inducer != _SEED) & (inducer < self.count)
        rows = np.flatnonzero(same_symbol & inducer_emitted)
        inducer_lcp = self.common.minima(previous_inducer[rows] + 1, inducer[rows])
        lcp[rows] = np.minimum(inducer_lcp, self.level.limit - 1) + 1
        # Compare directly for a symbol's first seed and for suffixes induced within this batch.
        rows = np.flatnonzero(
            same_symbol & ~inducer_emitted & (previous_inducer != _SEED)
        )
        left, right = positions[rows], positions[rows + 1]
        lcp[rows] = self.level.common_prefix(left, right, self.level.limit)
        return lcp

    def _induced(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose preceding suffix has this pass's type, and that suffix's start."""
        preceding = positions.astype(np.int64) - 1
        rows = np.flatnonzero(
            (self.level.small.take(preceding) == self.falling) & (preceding >= 0)
        )
        return rows, preceding.take(rows)

    def _priorities(self, positions: np.ndarray) -> np.ndarray:
        range_ids = self.level.range_of.take(self.level.text.take(positions))
        return 2 * (
            len(self.level.single_symbol) - 1 - range_ids if self.falling else range_ids
        )

    def _tuples(self, positions: np.ndarray, inducers, lcp) -> np.ndarray:
        tuples = np.empty((len(positions), 3), self.level.index_type)
        tuples[:, _POSITION], tuples[:, _INDUCER], tuples[:, _COMMON] = (
            positions,
            inducers,
            lcp,
        )
        return tuples


class _RangeMinima:
    """An append-only segment tree for range minimum queries."""

    def __init__(self, capacity: int, max_value: int, workspace: Workspace):
        sizes = [capacity >> height for height in range(capacity.bit_length())]
        self.layers = [
            workspace.zeros(size, np.min_scalar_type(max_value)) for size in sizes
        ]
        self.values = self.layers[0]
        self.size = 0

    def extend(self, values: np.ndarray) -> None:
        """Append values and update the minima in the parent layers."""
        start, end = self.size, self.size + len(values)
        self.values[start:end], self.size = values, end
        for child_layer, layer in zip(self.layers, self.layers[1:]):
            start, end = start // 2, end // 2
            if start == end:
                break
            pairs = child_layer[2 * start : 2 * end]
            layer[start:end] = np.minimum(pairs[::2], pairs[1::2])

    def minima(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        first = first.astype(np.int64)
        last = last.astype(np.int64)
        result = np.minimum(self.values[first], self.values[last])
        rows = np.arange(len(first))
        for layer in self.layers[1:]:
            active = np.flatnonzero(last - first > 1)
            if not len(active):
                break
            rows = rows[active]
            first = (first[active] + 1) >> 1
            last = (last[active] - 1) >> 1
            result[rows] = np.minimum(
                result[rows], np.minimum(layer[first], layer[last])
            )
        return result
