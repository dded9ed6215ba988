"""Detect benchmark contamination in documents with approximate string matching.

An item that allows k edits is split into k + 1 pieces, at least one of which must match exactly.
An Aho-Corasick automaton finds those matches. The same pigeonhole argument applies to the groups of two
and four pieces around a hit, so these are verified first, vectorised across hits, before the whole item
(Navarro and Baeza-Yates, 1999). All verification uses Myers' bit-parallel edit distance (1999).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from playtally.llm.letters import normalise_texts
from playtally.llm.tasks import (
    slice_by_size,
    map_batches,
    pieces,
    range_pairs,
    sanitise_text,
    make_text_udf,
)
from playtally.workspace import Scratch, materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, item_chars: int>>"
_CHUNKS_SCHEMA = "ids array<long>, items array<string>, chars long"
_GROUP_SIZES = (2, 4)
_WORD_BITS = 64
# Piece groups compare symbols by their low five bits. This can cause false positives, but never false negatives.
_SYMBOL_CLASSES = 32
# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2**21,
) -> DataFrame:
    """Return a row (`doc_id`, `item_id`, `edits`, `item_chars`) for each benchmark item found in a document.

    Both sides are normalised to lowercase letters and digits with single spaces between words. A document
    matches an item if some substring is within an edit distance of `error_rate` times the item's length;
    `edits` is the minimum such distance. Items shorter than `min_chars` must match exactly and on word
    boundaries; callers can use `item_chars` to judge how significant a match is.

    Null and empty texts match nothing, and the result is empty if either input is. Texts of any length are
    searched in full, duplicate rows on either side are reported separately, null ids stay null, and other
    columns are ignored.

    The benchmark is broadcast in blocks of `block_chars` characters, and `docs` is scanned once per block.
    """
    matchers = _iter_block_matchers(benchmark, error_rate, min_chars, block_chars)
    return reduce(
        DataFrame.union,
        (
            persist(docs.select("doc_id", inline(match_udf("text"))))
            for match_udf, persist in matchers
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2**21,
    harmless_chars: int = 0,
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds an item longer than `harmless_chars`. Other rows are unchanged."""
    for match_udf, persist in _iter_block_matchers(
        benchmark, error_rate, min_chars, block_chars
    ):
        docs = persist(
            docs.filter(
                coalesce(array_max(match_udf("text")["item_chars"]), lit(0))
                <= harmless_chars
            )
        )
    return docs


def _iter_block_matchers(
    benchmark: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> Iterator[tuple[Callable[[str], Column], Callable[[DataFrame], DataFrame]]]:
    """Yield a matching UDF and a persist function for each benchmark block. Always yields at least one pair.

    A block's broadcast is destroyed when the next block is requested, so callers must first materialise
    its results with the persist function.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    spark = benchmark.sparkSession

    def make_match_udf(index: Broadcast) -> Callable[[str], Column]:
        return make_text_udf(
            spark,
            lambda texts: index.value.search(texts.to_pylist()),
            _LEAKS_SCHEMA,
            max_bytes=2**20,
        )

    def broadcast_index(block: slice) -> Broadcast:
        block_chunks = (
            chunks.filter(col("chunk").isin(sizes["chunk"][block].to_pylist()))
            .toArrow()
            .sort_by("chunk")
        )
        ids, items = (
            chain.from_iterable(block_chunks[column].to_pylist())
            for column in ("ids", "items")
        )
        return spark.sparkContext.broadcast(
            ItemIndex(list(zip(ids, items)), error_rate, min_chars)
        )

    with Scratch(spark) as scratch:
        chunks = scratch.keep(_build_normalised_chunks(benchmark, block_chars))
        sizes = chunks.select("chunk", "chars").toArrow().sort_by("chunk")
        *leading_blocks, last_block = list(
            slice_by_size(sizes["chars"].to_numpy(), block_chars)
        ) or [slice(0, 0)]
        for block in leading_blocks:
            index = broadcast_index(block)
            yield make_match_udf(index), materialize
            index.destroy()
        index = broadcast_index(last_block)
    yield make_match_udf(index), lambda df: df


def _build_normalised_chunks(benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Group the normalised, non-empty `items` and their `ids` into numbered chunks that each fit in a block."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in pieces(batch)
        ):
            items = pa.array(
                normalise_texts(sub_batch["text"].to_pylist(), digits=True).strings(),
                pa.string(),
            )
            rows = pa.record_batch(
                {
                    "ids": sub_batch["item_id"],
                    "items": items,
                    "chars": pc.utf8_length(items),
                }
            )
            rows = rows.filter(pc.greater(rows["chars"], 0))
            for chunk in (
                rows[row_slice]
                for row_slice in slice_by_size(rows["chars"].to_numpy(), block_chars)
            ):
                lists = {
                    name: pa.ListArray.from_arrays([0, len(chunk)], chunk[name])
                    for name in ("ids", "items")
                }
                yield pa.record_batch(
                    lists | {"chars": [pc.sum(chunk["chars"]).as_py()]}
                )

    texts = benchmark.select(
        col("item_id").cast("long"), sanitise_text("text").alias("text")
    )
    return map_batches(texts, build_chunks, _CHUNKS_SCHEMA).withColumn(
        "chunk", monotonically_increasing_id()
    )


def myers_distances(match_masks: Iterable, length, full_mask) -> Iterator:
    """Yield, for each character of a text, the minimum edit distance from a pattern to a substring ending there.

    `match_masks` holds a bitmask of matching pattern positions per character, and `full_mask` has all `length`
    bits set. The arguments are arbitrary-width integers, or arrays of 64-bit words to process many patterns at once.
    """
    v_pos = full_mask
    v_neg = full_mask ^ full_mask
    distance = length
    last_bit = length - 1
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + ((h_pos >> last_bit) & 1) - ((h_neg >> last_bit) & 1)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero & full_mask
        yield distance


def _is_word_boundary(text: str, position: int) -> bool:
    adjacent = text[position - 1 : position + 1]
    return " " in adjacent or any(
        unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in adjacent
    )


class _Piece(NamedTuple):
    text: str
    item: int
    number: int
    end: int


class _PieceGroups(NamedTuple):
    """The enclosing group of each piece: its offset in the item, length, edit budget and match bitmasks."""

    start: np.ndarray
    length: np.ndarray
    errors: np.ndarray
    masks: np.ndarray

    def occur(
        self, symbols: np.ndarray, piece_idx: np.ndarray, item_start: np.ndarray
    ) -> np.ndarray:
        """Check whether each hit's group matches within its edit budget near the position implied by the hit."""
        length = self.length[piece_idx]
        max_edits = self.errors[piece_idx]
        window_start = item_start + self.start[piece_idx] - max_edits
        mask_offsets = piece_idx * _SYMBOL_CLASSES
        masks = self.masks.ravel()
        steps = range((length + 2 * max_edits).max(initial=1))
        match_masks = (
            masks.take(mask_offsets + symbols.take(window_start + step, mode="clip"))
            for step in steps
        )
        length = length.astype(np.uint64)
        return (
            reduce(
                np.minimum,
                myers_distances(
                    match_masks, length, ~np.uint64(0) >> (_WORD_BITS - length)
                ),
            )
            <= max_edits
        )


class ItemIndex:
    """A search index over one block of normalised items. Its lookup structures are built lazily on first use."""

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int = 0
    ):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [text for _, text in items]
        self.min_chars = min_chars
        self.budgets = [
            int(error_rate * len(text)) if len(text) >= min_chars else 0
            for text in self.texts
        ]

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the id, minimum edit distance and length of every matching item."""
        matches = [[] for _ in texts]
        if not self.texts:
            return matches
        letters = normalise_texts(texts, digits=True)
        joined_text = letters.joined()
        text_starts = letters.starts.tolist()
        candidate_starts = defaultdict(set)
        for item_idx, item_start, hit_end in self._candidates(
            joined_text, letters.symbols % _SYMBOL_CLASSES
        ):
            for text_idx, hit_item_idx, start in zip(
                letters.text_of(hit_end).tolist(),
                item_idx.tolist(),
                item_start.tolist(),
            ):
                candidate_starts[text_idx, hit_item_idx].add(start)
        for (text_idx, item_idx), item_starts in sorted(candidate_starts.items()):
            if (length := len(self.texts[item_idx])) < self.min_chars:
                if any(
                    _is_word_boundary(joined_text, pos)
                    and _is_word_boundary(joined_text, pos + length)
                    for pos in item_starts
                ):
                    matches[text_idx].append((self.ids[item_idx], 0, length))
                continue
            windows = self._windows(
                item_idx,
                sorted(item_starts),
                text_starts[text_idx] + 1,
                text_starts[text_idx + 1] - 1,
            )
            edits = self._least_edits(
                item_idx, (joined_text[start:end] for start, end in windows)
            )
            if edits <= self.budgets[item_idx]:
                matches[text_idx].append((self.ids[item_idx], edits, length))
        return matches

    def _candidates(
        self, joined_text: str, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of item indices, implied item starts and hit ends for the hits that pass group verification."""
        automaton, offsets, item_indices, piece_ends = self._automaton
        hit_ends, pattern_ids = (
            np.fromiter(chain.from_iterable(automaton.iter(joined_text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        for hit_idx, piece_idx in range_pairs(
            offsets[pattern_ids],
            offsets[pattern_ids + 1] - offsets[pattern_ids],
            limit=2**14,
        ):
            item_start = hit_ends[hit_idx] + 1 - piece_ends[piece_idx]
            for groups in self._groups:
                is_match = groups.occur(symbols, piece_idx, item_start)
                hit_idx = hit_idx[is_match]
                piece_idx = piece_idx[is_match]
                item_start = item_start[is_match]
            yield item_indices[piece_idx], item_start, hit_ends[hit_idx]

    def _windows(
        self, item_idx: int, item_starts: list[int], low: int, high: int
    ) -> list[list[int]]:
        """Return the windows between `low` and `high` that could contain the item, merging any that overlap."""
        max_edits, windows = self.budgets[item_idx], []
        for item_start in item_starts:
            start = max(low, item_start - max_edits)
            end = min(high, item_start + len(self.texts[item_idx]) + max_edits)
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        return windows

    def _least_edits(self, item_idx: int, passages: Iterable[str]) -> int:
        pattern = self.texts[item_idx]
        masks = defaultdict(int)
        for position, character in enumerate(pattern):
            masks[character] |= 1 << position
        length = len(pattern)
        distances = (
            myers_distances(map(masks.__getitem__, passage), length, 2**length - 1)
            for passage in passages
        )
        return min(chain.from_iterable(distances), default=length)

    def _border(self, item_idx: int, piece_number: int) -> int:
        """Return the start offset of the given piece within the item."""
        num_pieces = self.budgets[item_idx] + 1
        return min(piece_number, num_pieces) * len(self.texts[item_idx]) // num_pieces

    @cached_property
    def _pieces(self) -> list[_Piece]:
        return sorted(
            _Piece(
                text[
                    self._border(item_idx, number) : (
                        end := self._border(item_idx, number + 1)
                    )
                ],
                item_idx,
                number,
                end,
            )
            for item_idx, text in enumerate(self.texts)
            for number in range(self.budgets[item_idx] + 1)
        )

    @cached_property
    def _automaton(
        self,
    ) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray, np.ndarray]:
        """Build the Aho-Corasick automaton and its lookup arrays.

        The automaton emits n for the n-th distinct pattern, whose pieces are `_pieces[offsets[n] : offsets[n + 1]]`.
        """
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        offsets = []
        for piece_idx, piece in enumerate(self._pieces):
            if piece.text not in automaton:
                automaton.add_word(piece.text, len(offsets))
                offsets.append(piece_idx)
        automaton.make_automaton()
        item_indices, piece_ends = np.array(
            [(piece.item, piece.end) for piece in self._pieces]
        ).T
        return (
            automaton,
            np.array([*offsets, len(self._pieces)]),
            item_indices,
            piece_ends,
        )

    @cached_property
    def _groups(self) -> list[_PieceGroups]:
        """Build the piece groups for each verification level.

        Groups longer than a machine word are truncated, which is safe because a prefix never needs more edits.
        """
        levels = []
        for group_size in _GROUP_SIZES:
            group_specs = []
            masks = np.zeros((len(self._pieces), _SYMBOL_CLASSES), np.uint64)
            for row, piece in zip(masks, self._pieces):
                first_piece = piece.number - piece.number % group_size
                start = self._border(piece.item, first_piece)
                pattern = self.texts[piece.item][
                    start : self._border(piece.item, first_piece + group_size)
                ][:_WORD_BITS]
                bits = [0] * _SYMBOL_CLASSES
                for position, character in enumerate(pattern):
                    bits[ord(character) % _SYMBOL_CLASSES] |= 1 << position
                row[:] = bits
                group_specs.append(
                    (
                        start,
                        len(pattern),
                        min(group_size - 1, self.budgets[piece.item] - first_piece),
                    )
                )
            levels.append(_PieceGroups(*np.array(group_specs).T, masks))
        return levels
