"""Split texts into pieces around content-defined anchors, and find repeats among pieces that share an anchor.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the substring with the
lowest hash among the equal-length substrings starting in its first ``spacing`` bytes. Identical windows
have the same anchor at the same offset. Consecutive windows usually share an anchor, and the bytes
of such a run form a *piece*. Every window belongs to exactly one piece.
"""

from dataclasses import dataclass

import numpy as np

from gapcast.llm.ragged import parent_indices, ranges, run_start_mask, run_lengths
from gapcast.llm.suffix_sort import ExactComparator, PrefixHashes, sort_suffixes

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Pieces:
    """A batch of text pieces. ``start`` is relative to the text; ``anchor`` and ``echo`` are relative to the piece.

    In periodic text, consecutive duplicate pieces are collapsed into one, and ``echo`` is the total number
    of bytes they span. Otherwise it is 0.
    """

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    echo: np.ndarray


@dataclass(frozen=True)
class Stretches:
    """Byte ranges, each within one piece, with offsets relative to the start of the data buffer."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, selection: np.ndarray) -> "Stretches":
        return Stretches(
            self.piece[selection], self.start[selection], self.end[selection]
        )


@dataclass(frozen=True)
class Anchoring:
    window: int
    spacing: int
    seed: int

    def finer(self) -> "Anchoring":
        """Return an anchoring with longer anchors, so that fewer distinct windows share each one."""
        return Anchoring(self.window, max(1, self.spacing // 12), self.seed + 1)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> Pieces:
        """Split texts into pieces. Every text must be at least one window long."""
        changes, anchors, keys = self._anchor_changes(data)
        window_ends = offsets[1:] - self.window + 1
        bounds = np.sort(np.concatenate([changes, offsets, window_ends]))
        bounds = bounds[run_start_mask(bounds)]
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        within_text = bounds[:-1] < window_ends[text_idx]
        text_idx = text_idx[within_text]
        start = bounds[:-1][within_text]
        end = bounds[1:][within_text] + self.window - 1
        change_idx = np.searchsorted(changes, start, "right") - 1
        key = keys[change_idx]
        anchor = anchors[change_idx] - start
        run_bytes, keep_mask = _collapse_periodic_pieces(
            data, start, end, [text_idx, key, anchor, end - start]
        )
        columns = (
            text_idx,
            key.view(np.int64),
            start - offsets[text_idx],
            end - start,
            anchor,
            run_bytes,
        )
        return Pieces(*(column[keep_mask] for column in columns))

    def _anchor_changes(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor changes, with the position and hash of each new anchor."""
        chunk_results = []
        positions = np.arange(_WINDOWS_PER_CHUNK + self.spacing, dtype=np.uint64)
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1
            ]
            hashes = PrefixHashes(chunk, self.seed).of_all(
                self.window - self.spacing + 1
            )
            minima = hashes & ~_POSITION_MASK | positions[: len(hashes)]
            covered = 1
            while step := min(covered, self.spacing - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            changes = np.flatnonzero(run_start_mask(minima))
            anchors = (minima[changes] & _POSITION_MASK).astype(np.int64)
            chunk_results.append(
                (chunk_start + changes, chunk_start + anchors, hashes[anchors])
            )
        changes, anchors, keys = map(np.concatenate, zip(*chunk_results))
        is_new_anchor = run_start_mask(anchors)
        return changes[is_new_anchor], anchors[is_new_anchor], keys[is_new_anchor]

    def repeats(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        anchor: np.ndarray,
        groups: np.ndarray,
        is_partial: np.ndarray,
    ) -> tuple[Stretches, Stretches]:
        """Return each piece's range of repeated windows, and the windows that need comparing across groups.

        ``groups`` assigns pieces with the same anchor to one group, unless ``is_partial`` marks them as split
        across several. Only suffixes starting at anchors are sorted, and matches between adjacent suffixes are
        extended to the left. At least one occurrence of each distinct window remains unmatched by the preceding
        piece. Unmatched windows are compared here for complete groups and returned for partial groups.
        """
        start = offsets[:-1]
        end = offsets[1:]
        piece_idx = np.arange(len(anchor))
        anchor_pos = start + anchor
        prev, curr, right = sort_suffixes(
            data, anchor_pos, end - anchor_pos, groups, self.seed
        )
        max_left = np.minimum(anchor[prev], anchor[curr])
        left = ExactComparator(data[::-1]).common_extension(
            len(data) - anchor_pos[prev], len(data) - anchor_pos[curr], max_left
        )
        prev, curr, left, right = (
            values[left + right >= self.window] for values in (prev, curr, left, right)
        )
        matches = [
            Stretches(side, anchor_pos[side] - left, anchor_pos[side] + right)
            for side in (prev, curr)
        ]

        head_end, tail_start = end.copy(), end.copy()
        head_end[curr], tail_start[curr] = (
            anchor_pos[curr] - left + self.window - 1,
            anchor_pos[curr] + right - self.window + 1,
        )
        unmatched = Stretches(
            np.tile(piece_idx, 2),
            np.concatenate([start, tail_start]),
            np.concatenate([head_end, end]),
        )
        unmatched = unmatched.where(unmatched.end - unmatched.start >= self.window)
        group_sizes = run_lengths(groups)
        has_nonadjacent_pairs = np.repeat(group_sizes > 2, group_sizes) & ~is_partial
        matches += self._equal_windows(
            data, unmatched.where(has_nonadjacent_pairs[unmatched.piece])
        )

        # All windows of a piece overlap at its anchor, so its matches always merge into a single range.
        covered = Stretches(piece_idx, end.copy(), start.copy())
        for match in matches:
            np.minimum.at(covered.start, match.piece, match.start)
            np.maximum.at(covered.end, match.piece, match.end)
        return covered.where(covered.start < covered.end), unmatched.where(
            is_partial[unmatched.piece]
        )

    def _equal_windows(self, data: np.ndarray, spans: Stretches) -> list[Stretches]:
        """Find duplicate windows in the given byte ranges. Windows with a unique hash skip the suffix sort."""
        counts = spans.end - spans.start - self.window + 1
        piece_idx = spans.piece[parent_indices(counts)]
        start = ranges(spans.start, counts)
        hashes = PrefixHashes(data, self.seed).of(start, self.window)
        order = np.argsort(hashes)
        group_sizes = run_lengths(hashes[order])
        order = order[np.repeat(group_sizes > 1, group_sizes)]
        windows = Stretches(piece_idx, start, start + self.window).where(order)
        *sides, lcp = sort_suffixes(
            data, windows.start, windows.end - windows.start, hashes[order], self.seed
        )
        return [windows.where(side[lcp == self.window]) for side in sides]


def _collapse_periodic_pieces(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, group_keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's periodic run length in bytes (``echo``) and a mask that drops consecutive duplicates."""
    run_bytes = np.zeros_like(start)
    keep_mask = np.ones(len(start), bool)
    run_starts = np.flatnonzero(
        np.logical_or.reduce([run_start_mask(key) for key in group_keys])
    )
    run_ends = np.append(run_starts[1:], len(start)) - 1
    for first, last in zip(
        run_starts[run_starts < run_ends], run_ends[run_starts < run_ends]
    ):
        if np.array_equal(
            data[start[first] : end[last - 1]], data[start[first + 1] : end[last]]
        ):
            run_bytes[first], keep_mask[first + 1 : last + 1] = (
                end[last] - start[first],
                False,
            )
    return run_bytes, keep_mask
