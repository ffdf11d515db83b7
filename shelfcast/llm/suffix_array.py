"""Suffix array construction using Baier's non-recursive, linear-time grouping algorithm (CPM 2016).

The algorithm processes suffix groups sequentially, and most groups are tiny. To benefit from NumPy vectorization, it
runs on a batch of independent texts: each iteration processes the next group of every text.
"""

from collections.abc import Sequence

import numpy as np

from shelfcast.llm import arrays

_SENTINEL = 0
_COMPARISON_WIDTH = 8


class SuffixArrays:
    """Suffix arrays for a batch of texts, concatenated with a sentinel before, between and after them.

    `starts` holds the start offset of each text. `order` lists the suffix positions for each text in turn: its
    trailing sentinel first, then its suffixes in ascending order.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = arrays.offsets(self._lengths + 1)[:-1] + 1
        self._ends = self.starts + self._lengths
        self._symbols = (
            np.frombuffer(b"\0".join([b"", *texts, b""]), np.uint8).astype(np.int16) + 1
        )
        self._symbols[0] = self._symbols[self._ends] = _SENTINEL
        self.order, groups, next_smaller = self._group_by_lyndon_prefix()
        self._sort_within_groups(groups, next_smaller)

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, of each suffix in `order` and its predecessor.

        If a pair of adjacent suffixes continues the pair one position to the left, its LCP is one byte shorter.
        Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        symbols, size = self._symbols, len(self._symbols)
        previous = np.zeros(size, np.int64)
        previous[self.order[1:]] = self.order[:-1]
        matches = (symbols == symbols[previous]) & (symbols != _SENTINEL)
        irreducible = np.flatnonzero(
            np.append(True, ~(matches[:-1] & (previous[1:] == previous[:-1] + 1)))
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, _COMPARISON_WIDTH)), _COMPARISON_WIDTH
        )
        match_ends = irreducible.copy()
        distances = previous[irreducible] - irreducible
        active = np.flatnonzero(matches[irreducible])
        while len(active):
            active_windows = windows[match_ends[active]]
            mismatches = (
                active_windows != windows[match_ends[active] + distances[active]]
            ) | (active_windows == _SENTINEL)
            has_mismatch = mismatches.any(axis=1)
            match_ends[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _COMPARISON_WIDTH
            )
            active = active[~has_mismatch]
        return (match_ends.repeat(np.diff(irreducible, append=size)) - np.arange(size))[
            self.order
        ]

    def _group_by_lyndon_prefix(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the suffixes by their longest Lyndon prefix. A group's id is the index of its first slot.

        Suffixes are initially grouped by first symbol. Groups are processed in descending order, so a group's prefix
        is complete by the time it is reached. That prefix is appended to the prefix of each member's previous smaller
        suffix, which moves to a new group directly above its old one. Unprocessed suffixes form a linked list in text
        order, so when a member is processed, its neighbours are its previous and next smaller suffixes.
        """
        positions = np.arange(len(self._symbols))
        text_ids = np.append(
            0, np.arange(1, len(self.starts) + 1).repeat(self._lengths + 1)
        )
        first_symbols = text_ids << 9 | self._symbols
        order = first_symbols.argsort()
        slots = np.empty_like(order)
        groups = np.empty_like(order)
        sizes = np.zeros_like(order)
        slots[order] = positions
        run_starts, counts = arrays.find_runs(first_symbols[order])
        groups[order], sizes[run_starts] = run_starts.repeat(counts), counts
        previous_smaller = positions - 1
        next_smaller = positions + 1

        group_ends = self._ends[self._lengths > 0] + 1
        while len(group_ends):
            group_starts = groups[order[group_ends - 1]]
            members = order[
                arrays.concat_ranges(group_starts, group_ends - group_starts)
            ]
            member_groups = groups[members]
            parents = previous_smaller[members]
            successors = next_smaller[members]
            while (is_sibling := groups[parents] == member_groups).any():
                previous_smaller[members] = parents = np.where(
                    is_sibling, previous_smaller[parents], parents
                )
            is_last_child = groups[successors] != member_groups
            parents = parents[is_last_child]
            successors = successors[is_last_child]
            next_smaller[parents], previous_smaller[successors] = successors, parents
            _refine_groups(parents, successors - parents, order, slots, groups, sizes)
            group_ends = group_starts[
                self._symbols[order[group_starts - 1]] != _SENTINEL
            ]
        return order, groups, next_smaller

    def _sort_within_groups(self, groups: np.ndarray, next_smaller: np.ndarray) -> None:
        """Sort each group's members by their next smaller suffix, since they differ only after their shared prefix.

        The array is scanned in ascending order from the sentinel. When a suffix is scanned, its dependents (the
        suffixes that have it as their next smaller suffix) are appended to their groups.
        """
        order = self.order
        suffixes = np.flatnonzero(self._symbols != _SENTINEL)
        dependents = suffixes[next_smaller[suffixes].argsort()]
        dependent_counts = np.bincount(next_smaller[suffixes], minlength=len(order))
        dependent_offsets = arrays.offsets(dependent_counts)
        free_slots = np.arange(len(order))
        cursors, last_slots = self.starts, self._ends
        free_slots[cursors] += 1
        while len(cursors):
            scan_ends = free_slots[groups[order[cursors]]]
            scanned = order[arrays.concat_ranges(cursors, scan_ends - cursors)]
            ready = dependents[
                arrays.concat_ranges(
                    dependent_offsets[scanned], dependent_counts[scanned]
                )
            ]
            ready = ready[
                np.sort(groups[ready] << 32 | np.arange(len(ready))) & 0xFFFFFFFF
            ]
            run_starts, counts = arrays.find_runs(groups[ready])
            target_groups = groups[ready[run_starts]]
            order[arrays.concat_ranges(free_slots[target_groups], counts)] = ready
            free_slots[target_groups] += counts
            is_active = scan_ends <= last_slots
            cursors = scan_ends[is_active]
            last_slots = last_slots[is_active]


def _refine_groups(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    order: np.ndarray,
    slots: np.ndarray,
    groups: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Move `suffixes` to the end of their groups and split them into new groups ordered by prefix `lengths`."""
    keys = groups[suffixes] << 32 | lengths
    key_order = keys.argsort()
    suffixes = suffixes[key_order]
    keys = keys[key_order]
    run_starts, counts = arrays.find_runs(keys >> 32)
    source_groups = keys[run_starts] >> 32
    sizes[source_groups] -= counts
    split_points = source_groups + sizes[source_groups]
    new_slots = arrays.concat_ranges(split_points, counts)
    old_slots = slots[suffixes]

    groups[suffixes] = -1
    displaced = order[new_slots]
    displaced = displaced[groups[displaced] >= 0]
    vacated = old_slots[old_slots < split_points.repeat(counts)]
    order[vacated], slots[displaced] = displaced, vacated
    order[new_slots], slots[suffixes] = suffixes, new_slots
    run_starts, counts = arrays.find_runs(keys)
    groups[suffixes], sizes[new_slots[run_starts]] = (
        new_slots[run_starts].repeat(counts),
        counts,
    )
