"""Byte-pair encoding (BPE) by backtracking instead of merging the text (van Antwerpen and Neubeck, 2024).

A sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own
text. The encoder therefore picks the longest piece compatible with the previous one, and backtracks when
there is none. Each prefix has a unique encoding, so a failed position is never retried, and the running
time is linear in the text length.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import inf

import ahocorasick

NO_PIECE = -1

_REMEMBERED_PAIRS = 2**20
_SCAN_CHARS = 2**14


class BacktrackingEncoder:
    """BPE encoder for a vocabulary mapping piece text to id. Higher `scores` merge first; ties go to the leftmost."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._scores = {text: scores[piece] for text, piece in ids.items()}
        self._texts = {piece: text for text, piece in ids.items()} | {NO_PIECE: ""}
        self._lengths = [0] * len(scores)
        self._shorter = [NO_PIECE] * len(scores)
        self._backwards = ahocorasick.Automaton()
        for text, piece in ids.items():
            prefixes = (
                ids[text[:end]]
                for end in range(len(text) - 1, 0, -1)
                if text[:end] in ids
            )
            self._lengths[piece], self._shorter[piece] = len(text), next(
                prefixes, NO_PIECE
            )
            self._backwards.add_word(text[::-1], piece)
        self._backwards.make_automaton()
        self._scan_chars = _SCAN_CHARS + max(self._lengths)
        # Pair compatibility cache, indexed by left piece and then right piece. The last entry is for NO_PIECE.
        self._verdicts: list[dict[int, bool]] = [{} for _ in range(len(scores) + 1)]
        self._judged_pairs = 0

    def encode(self, text: str) -> list[int]:
        """Encode `text` as piece ids. It must be non-empty, and every character must be in the vocabulary."""
        longest = self.longest_pieces(text)
        lengths = self._lengths
        prefixes = self._shorter
        cache = self._verdicts
        text_length = len(text)
        failed_bitmap = bytearray(len(text) // 8 + 1)
        pieces = [NO_PIECE]
        position = 0
        piece = longest[0]
        while True:
            end = position + lengths[piece]
            is_valid = not failed_bitmap[end >> 3] >> (end & 7) & 1 and cache[
                pieces[-1]
            ].get(piece)
            if is_valid or is_valid is None and self._judge(pieces[-1], piece):
                pieces.append(piece)
                if end == text_length:
                    return pieces[1:]
                position, piece = end, longest[end]
                continue
            while prefixes[piece] == NO_PIECE:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= lengths[piece]
            piece = prefixes[piece]

    def longest_pieces(self, text: str) -> list[int]:
        """Return the longest piece that starts at each position.

        The automaton reports matches by end position, longest first, so both the text and the pieces are reversed.
        """
        longest = []
        for start in range(0, len(text), _SCAN_CHARS):
            matches = list(
                self._backwards.iter(text[start : start + self._scan_chars][::-1])
            )
            longest[start:] = dict(reversed(matches)).values()
        return longest

    def merged(self, text: str) -> list[str]:
        """Apply BPE merges to the characters of `text`. This takes quadratic time, so it is only used on piece pairs."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while (best_score := max(pair_scores, default=-inf)) > -inf:
            merge_index = pair_scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
            del pair_scores[merge_index]
            for left in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_scores))
            ):
                pair_scores[left] = get_score(parts[left] + parts[left + 1], -inf)
        return parts

    def _judge(self, left: int, right: int) -> bool:
        """Check and cache whether two pieces' joined text encodes to the same pair. The cache is cleared when full."""
        self._judged_pairs += 1
        if self._judged_pairs % _REMEMBERED_PAIRS == 0:
            for piece_cache in self._verdicts:
                piece_cache.clear()
        texts = [text for text in (self._texts[left], self._texts[right]) if text]
        self._verdicts[left][right] = is_compatible = (
            self.merged("".join(texts)) == texts
        )
        return is_compatible
