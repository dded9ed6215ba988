"""Exact byte-level BPE token counts for texts and all of their prefixes.

Any prefix of a BPE token sequence is the encoding of the text it covers. The encoding of a text prefix
is therefore the encoding of a shorter prefix plus one token, so a single dynamic programming pass can
store the last token and token count of every prefix. Token budgets and truncation use these counts.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.tasks import make_text_udf

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _SPECIAL = range(6)
# Contraction suffixes that byte-level pre-tokenization keeps attached to the apostrophe.
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
_CACHE_SIZE = 2**18
_MAX_CACHED_CHARS = 32


class PrefixCounter:
    """Token counter that matches the `tokenizers` library for byte-level BPE. Each special token counts as one."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        self.specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

        # A token's id is its byte value, or 256 plus the rank of the merge that produces it.
        token_ids = {character: byte for byte, character in _bytes_to_unicode().items()}
        self.merges = {}
        self.right_parts = [None] * 256
        self.lengths = [1] * 256
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    "every token must come from one merge of earlier tokens"
                )
            token_ids[left + right] = self.merges[token_ids[left], token_ids[right]] = (
                len(self.lengths)
            )
            self.right_parts.append(token_ids[right])
            self.lengths.append(len(left + right))

    def measure(self, texts: Sequence[str], limit: int) -> tuple[np.ndarray, list[int]]:
        """Return each text's token count and the character length of its longest prefix within `limit` tokens."""
        pretokens, offsets, text_bounds = self._split(texts)
        dict_encoded = pretokens.dictionary_encode()
        counts = np.fromiter(
            map(self._piece_tokens, dict_encoded.dictionary.to_pylist()), np.int64
        )
        token_offsets = np.append(0, np.cumsum(counts[dict_encoded.indices.to_numpy()]))
        totals = np.diff(token_offsets[text_bounds])
        prefix_lengths = [len(text) for text in texts]
        for i in np.flatnonzero(totals > limit):
            # Prefix counts are not monotonic within a pre-token, so search a window around the first one over budget.
            budget = token_offsets[text_bounds[i]] + limit
            overflow_idx = np.searchsorted(token_offsets, budget, "right") - 1
            start = max(text_bounds[i], overflow_idx - 3)
            stop = min(text_bounds[i + 1], overflow_idx + 2)
            window_counts = token_offsets[start] + np.array(
                [0, *self._running_counts(pretokens[start:stop].to_pylist())]
            )
            prefix_lengths[i] = (
                offsets[start]
                - offsets[text_bounds[i]]
                + np.flatnonzero(window_counts <= budget)[-1]
            )
        return totals, prefix_lengths

    def prefix_counts(self, text: str) -> list[int]:
        """Return the token counts of text[:1], text[:2] and so on."""
        return self._running_counts(self._split([text])[0].to_pylist())

    def _table(self, pretoken: bytes) -> list[int]:
        """Return the token count of each prefix of a pre-token, indexed by prefix length in bytes."""
        merge_suffix, lengths = self._absorb, self.lengths
        last_tokens, counts = [None], [0]
        for start, token in enumerate(pretoken):
            while start and (merged := merge_suffix(last_tokens[start], token)):
                start -= lengths[merged] - lengths[token]
                token = merged
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    @cached_property
    def _absorb(self):
        @lru_cache(_CACHE_SIZE)
        def merge_suffix(left: int, token: int) -> int | None:
            """Merge `token` with a suffix of `left` that no earlier merge has consumed, or return None."""
            merged, parent = None, len(self.lengths)
            while left is not None:
                if (candidate := self.merges.get((left, token), parent)) < parent:
                    merged = candidate
                left, parent = self.right_parts[left], left
            return merged

        return merge_suffix

    def _piece_tokens(self, pretoken: str) -> int:
        return (
            self._cached_count(pretoken)
            if len(pretoken) <= _MAX_CACHED_CHARS
            else self._count(pretoken)
        )

    @cached_property
    def _cached_count(self):
        return lru_cache(_CACHE_SIZE)(self._count)

    def _count(self, pretoken: str) -> int:
        return 1 if pretoken in self.specials else self._table(pretoken.encode())[-1]

    def _running_counts(self, pretokens: list[str]) -> list[int]:
        """Return the token count of the prefix ending at each character.

        Truncating early in some pre-tokens changes how they and the preceding pre-token are split.
        """
        counts, total_before_previous, total, previous = [], 0, 0, ""
        for pretoken in pretokens:
            table = self._table(pretoken.encode())
            prefix_counts = [
                total + table[end]
                for end in accumulate(len(character.encode()) for character in pretoken)
            ]
            resplit_chars = (
                len(pretoken)
                if pretoken in self.specials
                else 2 * (pretoken[0] == "'" or previous[-1:].isspace())
            )
            for length in range(1, min(resplit_chars, len(pretoken)) + 1):
                resplit, *_ = self._split([previous + pretoken[:length]])
                prefix_counts[length - 1] = total_before_previous + sum(
                    map(self._piece_tokens, resplit.to_pylist())
                )
            counts += prefix_counts
            total_before_previous, total, previous = (
                total,
                total + self._piece_tokens(pretoken),
                pretoken,
            )
        return counts

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-tokens, their character offsets, and the index of each text's first pre-token."""
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = self._kinds(code_points)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_starts] = True
        for text, offset in zip(texts, text_starts):
            for match in re.finditer(
                "|".join(map(re.escape, self.specials)) or "(?!)", text
            ):
                classes[offset + match.start() : offset + match.end()] = _SPECIAL
                is_boundary[[offset + match.start(), offset + match.end()]] = True

        # Each run of one character class is a pre-token. The last whitespace character before a word is
        # split off and, if it is a plain space, attached to the word.
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        leading_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[leading_spaces] = True
        is_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False
        for match in _CONTRACTION.finditer(joined):
            start, end = match.span()
            if (
                is_start[start]
                and not is_boundary[start + 1 : end].any()
                and classes[start] != _SPECIAL
            ):
                is_start[start + 1], is_start[end] = False, True

        offsets = np.flatnonzero(is_start)
        encoded = joined.encode()
        character_starts = np.append(
            np.flatnonzero(np.frombuffer(encoded, np.int8) >= -64), len(encoded)
        )
        buffers = pa.py_buffer(character_starts[offsets]), pa.py_buffer(encoded)
        pretokens = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        return pretokens, offsets, np.searchsorted(offsets, text_starts)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known_kinds.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]):
            self._known_kinds[code_point] = _character_class(chr(code_point))
        return self._known_kinds.take(code_points)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)


def count_tokens(docs: DataFrame, tokenizer_file: str | Path, limit: int) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, and `fitting_chars`, its length when truncated to `limit` tokens.

    `fitting_chars` is the full length if the text fits, otherwise the length of the longest prefix that does.
    No BOS or EOS token is added. Both values are 0 for null and empty texts, and long texts are counted in full.
    Duplicate rows are preserved. Existing columns with these names are overwritten, and all others are kept.
    Empty input produces empty output. The tokenizer file is read on the driver.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    spark = docs.sparkSession
    counter_bc = spark.sparkContext.broadcast(PrefixCounter(tokenizer_file))
    schema = "n_tokens long, fitting_chars long"
    measure_udf = make_text_udf(
        spark,
        lambda texts: counter_bc.value.measure(texts.to_pylist(), limit),
        schema,
        2**21,
    )
    token_stats = measure_udf("text")
    return docs.withColumns(
        {name: token_stats[name] for name in ("n_tokens", "fitting_chars")}
    )


def truncate_to_tokens(
    docs: DataFrame, tokenizer_file: str | Path, limit: int
) -> DataFrame:
    """Apply `count_tokens` and truncate `text` to `fitting_chars`. `n_tokens` is the count before truncation."""
    docs_with_counts = count_tokens(docs, tokenizer_file, limit)
    return docs_with_counts.withColumn(
        "text", F.left("text", col("fitting_chars").cast("int"))
    )


def prefix_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add `prefix_tokens`, whose i-th element is the exact token count of the first i characters of `text`."""
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer_file))

    def count_prefix_tokens(texts: pa.Array) -> list[list[int]]:
        return [counter_bc.value.prefix_counts(text) for text in texts.to_pylist()]

    return docs.withColumn(
        "prefix_tokens",
        make_text_udf(docs.sparkSession, count_prefix_tokens, "array<int>")("text"),
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to vocabulary file characters: printable non-space bytes to themselves, the rest to U+0100 onwards."""
    printable = {
        byte: chr(byte)
        for byte in range(256)
        if chr(byte).isprintable() and byte != ord(" ")
    }
    non_printable = [byte for byte in range(256) if byte not in printable]
    return printable | {byte: chr(256 + i) for i, byte in enumerate(non_printable)}


def _character_class(character: str) -> int:
    """Classify a character using the `tokenizers` library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "#")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return _SPACE
