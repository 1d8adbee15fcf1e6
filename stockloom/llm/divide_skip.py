"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, 2008), for one shard of documents."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from stockloom.llm.arrays import Lists, run_start_mask

# Coefficient from the paper that determines how many posting lists are treated as long.
LONG_LIST_COEFFICIENT = 0.0085

# The heap advances by this many document indices at a time, to avoid popping a dense list entry by entry.
STRETCH = 128

PROBES_PER_STEP = 1 << 15


class InvertedIndex:
    """Map each shingle to the sorted indices of the documents that contain it."""

    def __init__(self, shingle_sets: Lists):
        order = np.argsort(shingle_sets.values, kind="stable")
        is_list_start = run_start_mask(shingle_sets.values[order])
        self._documents = len(shingle_sets.sizes)
        self._shingles = shingle_sets.values[order][is_list_start]
        # Concatenate all posting lists, adding a base offset to each so that the whole array is sorted.
        self._postings = (
            np.cumsum(is_list_start) - 1
        ) * self._documents + shingle_sets.owners()[order]
        self._entries = shingle_sets.owners()[order].tolist()

    def search(
        self, query: np.ndarray, first_doc: int, min_overlaps: np.ndarray
    ) -> np.ndarray:
        """Return each document ``first_doc + i`` with at least ``min_overlaps[i]`` of the query's distinct shingles."""
        no_matches = np.empty(0, np.int64)
        if not len(min_overlaps):
            return no_matches
        positions = np.searchsorted(self._shingles, query)
        base_offsets = (
            positions[self._shingles.take(positions, mode="clip") == query]
            * self._documents
        )
        starts = np.searchsorted(self._postings, base_offsets + first_doc)
        lengths = (
            np.searchsorted(
                self._postings, base_offsets + first_doc + len(min_overlaps)
            )
            - starts
        )
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        threshold = int(min_overlaps.min())
        if len(by_length) < threshold:
            return no_matches

        long_count = min(
            threshold - 1,
            int(threshold / (LONG_LIST_COEFFICIENT * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(by_length, [len(by_length) - long_count])
        candidates, counts = self._merge_skip(
            starts[short_lists], (starts + lengths)[short_lists], threshold - long_count
        )
        return self._probe(
            base_offsets[long_lists],
            candidates,
            min_overlaps[candidates - first_doc] - counts,
        )

    def _merge_skip(
        self, starts: np.ndarray, stops: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that occur in at least ``threshold`` short lists, and their occurrence counts."""
        entries, merged = self._entries, []
        heap = [
            (entries[start], start, stop)
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            popped = [heapq.heappop(heap) for _ in range(threshold)]
            # No document before the last popped head can occur in enough lists, so skip all lists ahead to it.
            min_doc = popped[-1][0]
            while heap and heap[0][0] < min_doc + STRETCH:
                popped.append(heapq.heappop(heap))
            for _, start, stop in popped:
                end = bisect_left(entries, min_doc + STRETCH, start, stop)
                merged += entries[bisect_left(entries, min_doc, start, end) : end]
                if end < stop:
                    heapq.heappush(heap, (entries[end], end, stop))
        counts = np.bincount(np.array(merged, np.int64))
        candidates = np.flatnonzero(counts >= threshold)
        return candidates, counts[candidates]

    def _probe(
        self, base_offsets: np.ndarray, candidates: np.ndarray, hits_needed: np.ndarray
    ) -> np.ndarray:
        """Binary-search the long lists, shortest first, until each candidate meets its minimum overlap or is pruned."""
        accepted = []
        while True:
            accepted.append(candidates[hits_needed <= 0])
            is_pending = (hits_needed > 0) & (hits_needed <= len(base_offsets))
            candidates = candidates[is_pending]
            hits_needed = hits_needed[is_pending]
            if not len(candidates):
                return np.concatenate(accepted)
            batch_offsets, base_offsets = np.split(
                base_offsets, [1 + PROBES_PER_STEP // len(candidates)]
            )
            probe_keys = batch_offsets[:, None] + candidates
            found = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            hits_needed = hits_needed - np.count_nonzero(found == probe_keys, axis=0)
