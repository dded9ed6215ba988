"""Corpus-wide word counts, and document encoding over a bounded set of symbols.

The counts remain a distributed DataFrame. The most frequent words are broadcast with their counts,
which keeps hot keys out of the join. Exact counts for rarer words are looked up with a shuffle join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from playtally.llm.tasks import BATCH_BYTES, map_batches, pieces, sanitise_text
from playtally.operators.skew import join_lookup
from playtally.workspace import materialize

# End-of-text token. It cannot collide with a word because words are never empty.
END = ""
# Additive smoothing applied to every count, including those of unknown words.
PSEUDO_COUNT = 0.1
# Words without a dedicated symbol are hashed into this many buckets by their last two bytes.
SUFFIX_BUCKETS = 1021

_MIN_SYMBOL_COUNT = 5
_MAX_BROADCAST_WORD_BYTES = 64
_CHUNK_BYTES = 2 * BATCH_BYTES


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace and append END. Return the flattened tokens and the count per text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar(" ", texts.type), pa.scalar("", texts.type)
    )
    # Trailing whitespace yields one empty string, which serves as END. Left-trimming avoids another at the start.
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return words.flatten(), pc.list_value_length(words).to_numpy()


@dataclass(frozen=True)
class Vocabulary:
    """`counts` holds every `word` and its count `n`. The fields after `types` are bounded in size and can be broadcast."""

    counts: DataFrame
    tokens: int
    types: int
    common: pa.Array
    common_counts: np.ndarray
    masses: np.ndarray

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        max_word_symbols: int = 8192,
        max_common_words: int = 2**18,
    ) -> "Vocabulary":
        """Build a vocabulary from the tokens of all texts. A symbol's mass is the total smoothed count of its words."""
        if not 0 <= max_word_symbols <= 2**16 - SUFFIX_BUCKETS:
            raise ValueError(
                f"symbols take two bytes, so at most {2**16 - SUFFIX_BUCKETS} words can have their own"
            )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pieces(batch, max_bytes=_CHUNK_BYTES)
            ):
                words, counts = tokenize(chunk["text"])[0].value_counts().flatten()
                yield pa.record_batch(
                    {"word": words, "ending": _hash_suffixes(words), "n": counts}
                )

        texts = docs.select(sanitise_text("text").alias("text"))
        counts = map_batches(
            texts, count_partition, "word string, ending short, n long"
        )
        counts = materialize(
            counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        )
        suffix_stats = (
            counts.groupBy("ending")
            .agg(F.sum("n").alias("tokens"), F.count("*").alias("types"))
            .toArrow()
        )
        short_words = counts.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
        common_words = short_words.filter(
            col("n") > _rare_count_threshold(short_words, max_common_words)
        ).toArrow()
        common_words = common_words.sort_by(
            [("n", "descending"), ("word", "ascending")]
        )

        buckets, token_counts, type_counts = (
            column.to_numpy() for column in suffix_stats.columns
        )
        common_counts = common_words["n"].to_numpy()
        word_masses = common_counts[:max_word_symbols]
        word_masses = word_masses[word_masses >= _MIN_SYMBOL_COUNT] + PSEUDO_COUNT
        bucket_masses = np.bincount(
            buckets, token_counts + PSEUDO_COUNT * type_counts, SUFFIX_BUCKETS
        )
        bucket_masses = (
            bucket_masses
            - np.bincount(
                common_words["ending"].to_numpy()[: len(word_masses)],
                word_masses,
                SUFFIX_BUCKETS,
            )
            + PSEUDO_COUNT
        )
        words = common_words["word"].combine_chunks()
        masses = np.append(bucket_masses, word_masses)
        return cls(
            counts.drop("ending"),
            int(token_counts.sum()),
            int(type_counts.sum()),
            words,
            common_counts,
            masses,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with the model input columns, add a unique `row` id, and materialize the result.

        `symbols` holds two bytes per token. `known` and `log_counts` cover the common words only;
        `with_rare_words` adds the remaining words, which are listed in `rare`.
        """
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
            (self.common, self.common_counts, len(self.masses))
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pieces(batch, max_bytes=_CHUNK_BYTES)
            ):
                columns = dict(zip(chunk.column_names[:-1], chunk.columns))
                yield pa.record_batch(
                    columns | _encode(chunk["text"], *vocabulary_bc.value)
                )

        passthrough_df = docs.drop("text")
        schema = f"{passthrough_df.schema.toDDL()}, symbols binary, known long, log_counts double, rare array<string>"
        encoded_df = map_batches(
            docs.select(*passthrough_df.columns, sanitise_text("text").alias("text")),
            encode_partition,
            schema,
        )
        return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))

    def with_rare_words(self, df: DataFrame, encoded_df: DataFrame) -> DataFrame:
        """Add the contribution of rare words to `known` and `log_counts`. `df` must be derived from `encoded_df`."""
        rare_counts = join_lookup(
            encoded_df.select("row", explode("rare").alias("word")),
            self.counts,
            ["word"],
        )
        log_count_delta = log10(col("n") / PSEUDO_COUNT + 1)
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("rare_known"), F.sum(log_count_delta).alias("rare_gain")
        )
        joined_df = df.join(rare_totals, "row", "left").fillna(
            0, ["rare_known", "rare_gain"]
        )
        return joined_df.withColumns(
            {
                "known": col("known") + col("rare_known"),
                "log_counts": col("log_counts") + col("rare_gain"),
            }
        ).drop("rare_known", "rare_gain")


def _rare_count_threshold(counts: DataFrame, max_common_words: int) -> int:
    """Return the smallest count exceeded by at most `max_common_words` words.

    The histogram is safe to collect because a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    return int(
        histogram["n"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > max_common_words]
        .max(initial=0)
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    data, ends, sizes = (
        np.append(np.frombuffer(data, np.uint8), np.uint8(0)),
        offsets[1:],
        np.diff(offsets),
    )
    last_byte, prev_byte = (
        np.where(sizes >= i, data.take(ends - i, mode="clip"), 0).astype(int)
        for i in (1, 2)
    )
    return ((prev_byte << 8 | last_byte) % SUFFIX_BUCKETS).astype(np.int16)


def _encode(
    texts: pa.Array, common_words: pa.Array, counts: np.ndarray, num_symbols: int
) -> dict[str, pa.Array]:
    """Encode texts as model input columns. `log_counts` treats rare words as unknown until their counts are joined."""
    words, lengths = tokenize(texts)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    ranks = (
        pc.index_in(words, common_words.cast(words.type))
        .fill_null(len(common_words))
        .to_numpy()
    )
    is_rare = ranks == len(common_words)
    symbols = np.where(
        ranks + SUFFIX_BUCKETS < num_symbols,
        ranks + SUFFIX_BUCKETS,
        _hash_suffixes(words),
    ).astype("<u2")
    num_rare = np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
    buffers = [None, pa.py_buffer(2 * offsets), pa.py_buffer(symbols)]
    return {
        "symbols": pa.BinaryArray.from_buffers(pa.binary(), len(texts), buffers),
        "known": pa.array(lengths - num_rare),
        "log_counts": pa.array(
            np.add.reduceat(
                np.log10(np.append(counts, 0) + PSEUDO_COUNT)[ranks], offsets[:-1]
            )
        ),
        "rare": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(num_rare)).astype(np.int32), words.filter(is_rare)
        ),
    }
