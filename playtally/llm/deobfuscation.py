"""Restore obfuscated words such as "1d10t", "i.d.i.o.t", "id iot" or "idiooot" with noisy-channel decoding.

Ambiguous characters expand the text into a lattice of candidate symbols, each with a channel cost.
Viterbi search finds the path with the lowest combined channel and character language model cost.
Unambiguous characters have a single candidate, and all paths merge once such characters fill the
model's context, so only short windows around ambiguous characters are searched.
"""

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.kneser_ney import ORDER, SYMBOL_BITS, last_symbols, ngram_keys
from playtally.llm.letters import SPACE, Letters, padded_code_points, to_symbols
from playtally.llm.spelling import SpellingModel
from playtally.llm.tasks import make_text_udf

# Maps each leetspeak character to the letters it can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# Channel costs, in the same unit as the language model's costs.
_LOOKALIKE_COST = 1.0
_LITERAL_COST = 5.0
_SPACING_COST = 0.5
_REPETITION_COST = 1.5
# A slip is a doubled letter or a space inside a word. Doubled letters and spaces are common in normal text,
# so deleting one requires strong evidence.
_SLIP_COST = 6.0

# An ambiguous position is tagged with its lookalike character or with one of these codes.
_PLAIN, _SPACING, _REPETITION, _SLIP = 0, 1, 2, 3
_DELETION_COSTS = {
    _SPACING: _SPACING_COST,
    _REPETITION: _REPETITION_COST,
    _SLIP: _SLIP_COST,
}
# Added to the tag of a lookalike that repeats the previous character.
_REPEATED = 128
_DELETED = 0
_MAX_CACHED_WINDOW = 64
_IS_LOOKALIKE = np.isin(np.arange(129), [ord(character) for character in LOOKALIKES])
_ALSO_PUNCTUATION = [ord(character) for character in "!|+"]


class Decoder:
    def __init__(self, characters: SpellingModel):
        self.characters = characters

    def __reduce__(self):
        """Exclude the caches from pickling, so they stay local to each process."""
        return Decoder, (self.characters,)

    @classmethod
    def train(cls, docs: DataFrame) -> "Decoder":
        """Train the spelling model on every n-gram in the `text` column."""
        return cls(SpellingModel.train(docs))

    def restore(self, texts: list[str]) -> Letters:
        """Return the most likely decoding of each text, as lowercase words separated by single spaces."""
        code_points, starts = padded_code_points(texts)
        letters = Letters(to_symbols(code_points), starts)
        tags = _mark_ambiguous_chars(code_points, letters)
        keep_mask = ~letters.repeats(
            (letters.symbols == SPACE) & ((tags == _PLAIN) | (tags == _SPACING))
        )
        letters = letters.select(keep_mask)
        tags = tags[keep_mask]
        tags[self._slips(letters, tags)] = _SLIP

        restored = letters.symbols.copy()
        for start, end, first_ambiguous in _windows(letters, np.flatnonzero(tags)):
            decode = (
                self._cached_path
                if end - start <= _MAX_CACHED_WINDOW
                else self._best_path
            )
            path = decode(
                letters.symbols[start:end].tobytes(), tags[start:end].tobytes()
            )
            restored[first_ambiguous:end] = path[first_ambiguous - start :]
        return Letters(restored, letters.starts).select(restored != _DELETED).squeeze()

    def _slips(self, letters: Letters, tags: np.ndarray) -> np.ndarray:
        """Find spaces and doubled letters near another ambiguity, or whose deletion alone saves more than it costs."""
        symbols = letters.symbols
        is_plain = tags == _PLAIN
        is_candidate = is_plain & (
            (symbols == SPACE) | (symbols == np.roll(symbols, 1))
        )
        is_candidate[letters.starts[:-1]] = is_candidate[letters.starts[1:] - 1] = False
        positions = np.flatnonzero(is_candidate)
        keys = ngram_keys(letters)
        text_idx = np.repeat(
            np.arange(len(letters.starts) - 1),
            np.diff(np.searchsorted(positions, letters.starts)),
        )
        first = letters.starts[text_idx]
        last = letters.starts[text_idx + 1] - 1

        keys_after_deletion = keys[positions - 1]
        gain = self.characters.costs(keys[positions])
        for offset in range(1, ORDER):
            next_positions = np.minimum(positions + offset, last)
            keys_after_deletion = (
                keys_after_deletion << SYMBOL_BITS | symbols[next_positions]
            )
            cost_reduction = self.characters.costs(
                keys[next_positions]
            ) - self.characters.costs(keys_after_deletion)
            gain += cost_reduction * (positions + offset <= last)

        is_selected = gain > _SLIP_COST
        is_plain[positions[is_selected]] = False
        for offset in range(1 - ORDER, ORDER):
            is_selected |= ~is_plain[np.clip(positions + offset, first, last)]
        return positions[is_selected]

    @cached_property
    def _cached_path(self):
        return lru_cache(2**16)(self._best_path)

    @cached_property
    def _cached_cost(self):
        return lru_cache(2**16)(self.characters.cost)

    def _best_path(self, symbols: bytes, tags: bytes) -> np.ndarray:
        """Run Viterbi search. A state is the n-gram context; a path is a linked list of (symbol, previous path)."""
        paths = {0: (0.0, None)}
        symbol_cost = self._cached_cost
        for symbol, tag in zip(memoryview(symbols).cast("H"), tags):
            next_paths = {}
            for candidate, channel_cost in _candidate_symbols(symbol, tag):
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    if (
                        candidate != _DELETED
                        and not candidate == SPACE == last_symbols(state, 1)
                    ):
                        key = state << SYMBOL_BITS | candidate
                        cost = cost + symbol_cost(key)
                        state = last_symbols(key, ORDER - 1)
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (candidate, path)
            paths = next_paths
        _, path = min(paths.values(), key=lambda scored_path: scored_path[0])
        decoded = []
        while path:
            candidate, path = path
            decoded.append(candidate)
        return np.array(decoded[::-1], np.uint16)


def deobfuscate_texts(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """Add a `restored` column with the deobfuscated words of `text`, or an empty string if `text` is null."""
    broadcast_decoder = docs.sparkSession.sparkContext.broadcast(decoder)

    def restore_batch(texts: pa.Array) -> list[str]:
        return broadcast_decoder.value.restore(texts.to_pylist()).strings()

    restore_udf = make_text_udf(docs.sparkSession, restore_batch, "string")
    return docs.withColumn("restored", restore_udf("text"))


def _candidate_symbols(symbol: int, tag: int) -> list[tuple[int, float]]:
    if tag == _PLAIN:
        return [(symbol, 0.0)]
    if tag in _DELETION_COSTS:
        return [(symbol, 0.0), (_DELETED, _DELETION_COSTS[tag])]
    if tag >= _REPEATED:
        return [
            *_candidate_symbols(symbol, tag - _REPEATED),
            (_DELETED, _REPETITION_COST),
        ]
    return [
        (SPACE, _LITERAL_COST),
        *[(ord(letter), _LOOKALIKE_COST) for letter in LOOKALIKES[chr(tag)]],
    ]


def _mark_ambiguous_chars(code_points: np.ndarray, letters: Letters) -> np.ndarray:
    """Tag lookalikes next to a letter, separators between three or more single characters, and tripled letters."""
    symbols = letters.symbols
    tags = np.zeros(len(symbols), np.uint8)
    is_letter = symbols != SPACE

    positions = np.flatnonzero(_IS_LOOKALIKE.take(code_points, mode="clip"))
    is_punctuation = (
        np.isin(code_points[positions], _ALSO_PUNCTUATION) & ~is_letter[positions + 1]
    )
    positions = positions[
        ~is_punctuation | (to_symbols(code_points[positions + 1], digits=True) != SPACE)
    ]
    is_run_start = np.diff(positions, prepend=-2) > 1
    first = positions[is_run_start]
    last = positions[np.diff(positions, append=len(symbols) + 1) > 1]
    is_decorative = (
        (last - first >= 2)
        & (code_points[first] == code_points[last])
        & ~is_letter[last + 1]
    )
    in_word = (is_letter[first - 1] | is_letter[last + 1]) & ~is_decorative
    obfuscated = positions[in_word[np.cumsum(is_run_start) - 1]]

    is_glyph = is_letter.copy()
    is_glyph[positions] = True
    glyphs = np.flatnonzero(is_glyph)
    isolated = np.flatnonzero(
        (is_glyph[1:-1] & ~is_glyph[:-2] & ~is_glyph[2:])[glyphs - 1]
    )
    left = glyphs[isolated[:-2]]
    middle = glyphs[isolated[1:-1]]
    right = glyphs[isolated[2:]]
    is_spaced = (isolated[2:] - isolated[:-2] == 2) & (
        letters.text_of(left) == letters.text_of(right)
    )
    is_spaced &= is_letter[left] | is_letter[middle] | is_letter[right]
    glyphs = np.concatenate([left[is_spaced], middle[is_spaced], right[is_spaced]])
    obfuscated = np.concatenate([obfuscated, glyphs[~is_letter[glyphs]]])
    tags[obfuscated] = code_points[obfuscated] + _REPEATED * (
        code_points[obfuscated] == code_points[obfuscated - 1]
    )
    tags[left[is_spaced] + 1] = tags[middle[is_spaced] + 1] = _SPACING

    triple_ends = (
        np.flatnonzero(
            (symbols[2:] == symbols[1:-1])
            & (symbols[2:] == symbols[:-2])
            & is_letter[2:]
        )
        + 2
    )
    tags[triple_ends] = tags[triple_ends - 1] = _REPETITION
    return tags


def _windows(letters: Letters, ambiguous_pos: np.ndarray) -> list[list[int]]:
    """Return the start, end and first ambiguous position of each window that can be decoded independently."""
    text_idx = letters.text_of(ambiguous_pos)
    is_start = (np.diff(ambiguous_pos, prepend=-ORDER) >= ORDER) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    first = ambiguous_pos[is_start]
    last = ambiguous_pos[np.roll(is_start, -1)]
    text_idx = text_idx[is_start]
    starts = np.maximum(first - (ORDER - 1), letters.starts[text_idx])
    ends = np.minimum(last + ORDER, letters.starts[text_idx + 1])
    return np.stack([starts, ends, first], axis=1).tolist()
