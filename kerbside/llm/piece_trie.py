"""A double-array trie of token pieces and the best segmentation of many words at once."""

from __future__ import annotations

import numpy as np

from .runs import ragged


class PieceTrie:
    """Pieces with log scores in two flat arrays.

    From state ``s`` byte ``c`` leads to ``t = base[s] + c + 1`` if
    ``check[t] == s``.  ``piece[t]`` is the id of the piece that ends there, or -1.
    """

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, number in pieces.items():
            node = 0
            for code in text:
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][code]
            ends[node] = number
        self.depth = max(map(len, pieces), default=0)
        # Nodes with several children go one after the other; those with one fill the holes.
        place, base = {0: 0}, {}
        used, start, hole = bytearray(1 << 16), 257, 257
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            codes = sorted(children[node])
            if not codes:
                break
            if start + 1024 > len(used):
                used += bytes(len(used))
            if len(codes) > 1:
                at = start - codes[0] - 1
                while any(used[at + code + 1] for code in codes):
                    at += 1
                start = at + codes[0] + 1
            else:
                hole = used.index(0, hole)
                at = hole - codes[0] - 1
                start = max(start, hole)
            for code in codes:
                used[at + code + 1] = 1
                place[children[node][code]] = at + code + 1
            base[node] = at
        check, piece = (np.full(len(used) + 257, -1, np.int32) for _ in range(2))
        self.base = np.full(len(check), -1, np.int32)
        for node, edges in enumerate(children):
            state = place[node]
            piece[state] = ends[node]
            self.base[state] = base.get(node, -1)
            for child in edges.values():
                check[place[child]] = state
        self.check, self.piece = check, piece

    def segment(self, words: list[bytes], score: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the highest total score for every word: all ids in a row, and their number per word.

        ``byte_ids`` are the ids of single bytes, which stand in wherever no
        piece fits.  Runs the Viterbi recursion over positions, all words of
        about the same length side by side.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        parts, counts, start = [np.empty(0, np.int32)], np.zeros(len(words), np.int64), 0
        while start < len(order):
            width = max(int(sizes[order[start]]), 1)
            stop = start + int(np.searchsorted(sizes[order[start:]], width + width // 4, side="right"))
            stop = min(stop, start + max(1, 2_000_000 // width))
            group = order[start:stop]
            ids, counts[group] = self._segment_group([words[i] for i in group], sizes[group], score, byte_ids)
            parts.append(ids)
            start = stop
        # The parts hold the words by length; put them back into the given order.
        ids, sorted_counts = np.concatenate(parts), counts[order]
        place = np.empty(len(words), np.int64)
        place[order] = np.cumsum(sorted_counts) - sorted_counts
        return ragged(ids, place, counts, np.arange(len(words))), counts

    def _segment_group(self, words, sizes, score, byte_ids):
        """Words side by side: row ``at`` of each table holds position ``at`` of all words."""
        rows, width = len(words), int(sizes.max(initial=0))
        codes = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(rows, width)
        codes = np.ascontiguousarray(codes.T)
        best = np.full((width + 1, rows), -np.inf)
        best[0] = 0
        last = np.zeros((width + 1, rows), np.int32)
        step = np.zeros((width + 1, rows), np.int32)

        def improve(live, length, ids):
            total = best[at].take(live) + score.take(ids)
            better = total > best[at + length].take(live)
            live = live[better]
            best[at + length][live] = total[better]
            last[at + length][live] = ids[better]
            step[at + length][live] = length

        for at in range(width):
            live = np.flatnonzero(sizes > at)
            improve(live, 1, byte_ids.take(codes[at].take(live)))
            base = np.full(len(live), self.base[0])
            state = np.zeros(len(live), np.int32)
            for length in range(1, min(self.depth, width - at) + 1):
                target = base + codes[at + length - 1].take(live) + 1
                on = np.flatnonzero(self.check.take(target) == state)
                live, state = live.take(on), target.take(on)
                ids = self.piece.take(state)
                if (ends := np.flatnonzero(ids >= 0)).size:
                    improve(live.take(ends), length, ids.take(ends))
                base = self.base.take(state)
                if not (more := np.flatnonzero(base >= 0)).size:
                    break
                live, state, base = live.take(more), state.take(more), base.take(more)
        place, out = sizes.copy(), []
        while (left := np.flatnonzero(place > 0)).size:
            ids = np.full(rows, -1, np.int32)
            ids[left] = last[place[left], left]
            place[left] -= step[place[left], left]
            out.append(ids)
        table = np.array(out[::-1], np.int32).reshape(-1, rows).T
        used = table >= 0
        return table[used], used.sum(1)
