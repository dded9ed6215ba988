"""Encode texts as a single array of 16-bit symbols, normalising case, punctuation and whitespace."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")

_MAX_LETTER_CODE_POINT = 0x33479
# Letters beyond 16 bits are hashed into the Private Use Area, which contains no letters of its own.
_SHARED_SYMBOLS = range(0xE000, 0xF900)


class Letters(NamedTuple):
    """Text i is symbols[starts[i]:starts[i + 1]]. It begins and ends with a space, which may be the same one."""

    symbols: np.ndarray
    starts: np.ndarray

    def select(self, mask: np.ndarray) -> "Letters":
        """Filter symbols by `mask`, which must include the first symbol of each text."""
        dropped_indices = np.flatnonzero(~mask)
        return Letters(
            self.symbols[mask],
            self.starts - np.searchsorted(dropped_indices, self.starts),
        )

    def repeats(self, mask: np.ndarray) -> np.ndarray:
        """Flag positions where `mask` is true for both a symbol and its predecessor in the same text."""
        is_repeat = np.append(False, mask[1:] & mask[:-1])
        is_repeat[self.starts[:-1]] = False
        return is_repeat

    def squeeze(self) -> "Letters":
        """Collapse consecutive spaces into one."""
        return self.select(~self.repeats(self.symbols == SPACE))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def joined(self) -> str:
        return self.symbols.tobytes().decode("utf-16-le")

    def strings(self) -> list[str]:
        joined = self.joined()
        starts = self.starts.tolist()
        return [joined[start:end].strip(" ") for start, end in zip(starts, starts[1:])]


def padded_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and start offsets."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    return code_points, np.cumsum([0, *(len(text) + 2 for text in texts)])


def to_symbols(code_points: np.ndarray, digits: bool = False) -> np.ndarray:
    """Lowercase letters, keep combining marks and optionally digits, and map everything else to a space."""
    return _symbol_table("LMN" if digits else "LM").take(code_points, mode="clip")


def normalise_texts(texts: Sequence[str], digits: bool = False) -> Letters:
    """Normalise one or more texts to lowercase words separated by single spaces."""
    code_points, starts = padded_code_points(texts)
    return Letters(to_symbols(code_points, digits), starts).squeeze()


@cache
def _symbol_table(categories: str) -> np.ndarray:
    def to_symbol(character: str) -> int:
        if unicodedata.category(character)[0] not in categories:
            return SPACE
        lower = ord(character.lower()[0])
        return lower if lower < 2**16 else _SHARED_SYMBOLS[lower % len(_SHARED_SYMBOLS)]

    return np.array(
        [*map(to_symbol, map(chr, range(_MAX_LETTER_CODE_POINT + 1))), SPACE], np.uint16
    )
