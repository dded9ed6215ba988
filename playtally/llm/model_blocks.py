"""Kneser-Ney models of any size, smoothed in Spark and applied one bounded block at a time.

The cost of a symbol is the sum of the unseen-symbol cost, a backoff cost for each of its contexts in
the model, and a correction for each of its n-grams in the model. These terms are the rows of one
sparse table, which can be split at any row because a text's costs are additive across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    sha2,
    shiftrightunsigned,
    unhex,
    zip_with,
)

from playtally.llm.columns import unique_column_name
from playtally.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    UNSEEN_COST,
    SortedHashes,
    last_symbols,
    ngram_keys,
)
from playtally.llm.letters import normalise_texts
from playtally.llm.tasks import range_pairs, sanitise_text, make_text_udf
from playtally.operators.skew import join_lookup, number_rows
from playtally.workspace import Scratch, materialize

ENTROPIES_SCHEMA = "entropies array<double>, length long"


class _Block:
    """A slice of model terms sorted by key. For each order and term type, an index maps keys to per-label costs."""

    def __init__(self, terms: pa.Table, labels: list[str], is_first: bool):
        self.width = len(labels)
        self.base = UNSEEN_COST * is_first
        self.columns = pc.index_in(terms["label"], pa.array(labels)).to_numpy()
        self.costs = terms["cost"].to_numpy()
        self.parts = []
        keys = terms["key"].to_numpy().view(np.uint64)
        parts = terms["part"].to_numpy()
        for part in np.unique(parts).tolist():
            row_indices = np.flatnonzero(parts == part)
            unique_keys, first_indices, counts = np.unique(
                keys[row_indices], return_index=True, return_counts=True
            )
            key_index = SortedHashes(unique_keys)
            spans = np.zeros((2, len(unique_keys) + 1), np.int32)
            spans[:, key_index.find(unique_keys)] = row_indices[first_indices], counts
            self.parts.append((*divmod(part, 2), key_index, spans))

    def measure(self, texts: pa.Array) -> tuple:
        """Return this block's contribution to each text's cross-entropies, and the text lengths."""
        letters = normalise_texts(texts.to_pylist())
        keys = ngram_keys(letters)
        lengths = np.diff(letters.starts)
        offsets = np.repeat(np.arange(len(texts)) * self.width, lengths)
        totals = np.zeros(len(texts) * self.width)
        for order, is_context, key_index, spans in self.parts:
            positions = key_index.find(
                last_symbols(keys, order) >> SYMBOL_BITS * is_context
            )
            for symbol, term in range_pairs(*spans[:, positions]):
                totals += np.bincount(
                    offsets[symbol] + self.columns[term], self.costs[term], len(totals)
                )
        return (
            self.base + totals.reshape(-1, self.width) / lengths[:, None]
        ).tolist(), lengths


@dataclass(frozen=True)
class ModelBlocks:
    """The same models as `CharacterModels`, stored as a materialized `terms` table with row numbers in `place`."""

    terms: DataFrame
    labels: list[str]
    max_cells: int

    @classmethod
    def smooth(
        cls, counts: DataFrame, labels: list[str], max_cells: int
    ) -> "ModelBlocks":
        """Build smoothed models from the counts `n` per `label` and `key`, in blocks of at most `max_cells` terms."""
        with Scratch(counts.sparkSession) as scratch:
            terms = _compute_term_costs(counts, scratch).withColumn("all", lit(0))
            numbered = number_rows(
                terms,
                ["all"],
                [col(name) for name in ("part", "key", "label")],
                "place",
            )
            return cls(materialize(numbered), labels, max_cells)

    def blocks(self) -> Iterator[_Block]:
        for offset in range(0, max(self.terms.count(), 1), self.max_cells):
            block_terms = self.terms.filter(
                col("place").between(offset + 1, offset + self.max_cells)
            )
            yield _Block(
                block_terms.toArrow().sort_by("place"),
                self.labels,
                is_first=offset == 0,
            )

    def measure(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, a struct with the `entropies` of `text` under each label's model and its `length`.

        Blocks are broadcast one at a time, with one scan of the texts per block. Only the running sums are
        stored between blocks, keyed by text digest, and they are joined back to `docs` once at the end.
        """
        spark = docs.sparkSession
        digest = unhex(sha2(sanitise_text("text"), 256))
        scratch = None
        sums = None
        for block in self.blocks():
            bc_block = spark.sparkContext.broadcast(block)
            block_score = make_text_udf(
                spark, lambda texts: bc_block.value.measure(texts), ENTROPIES_SCHEMA
            )("text")
            scores = docs.select(
                digest.alias("digest"), block_score.alias("share")
            ).dropDuplicates(["digest"])
            if sums is not None:
                summed_entropies = zip_with(
                    "share.entropies", "earlier.entropies", lambda x, y: x + y
                )
                scores = scores.join(sums.toDF("digest", "earlier"), "digest")
                scores = scores.select(
                    "digest",
                    col("share")
                    .withField("entropies", summed_entropies)
                    .alias("share"),
                )
            previous_scratch = scratch
            scratch = Scratch(spark)
            sums = scratch.keep(scores)
            bc_block.destroy()
            if previous_scratch:
                previous_scratch.remove()
        join_key = unique_column_name(docs, "text_digest")
        return join_lookup(
            docs.withColumn(join_key, digest),
            sums.toDF(join_key, output_col),
            [join_key],
        ).drop(join_key)


def _compute_term_costs(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the `cost` per `label`, `part` and `key`. `part` is 2 * order for n-grams and 2 * order + 1 for contexts."""
    n = col("n")
    key = col("key")
    order = col("order")

    def suffix(length: int) -> Column:
        return key.bitwiseAND(last_symbols(-1, length))

    levels = [
        counts.filter(n > 0).select("label", "key", "n", lit(ORDER).alias("order"))
    ]
    for lower_order in range(ORDER - 1, 0, -1):
        continuation_counts = (
            levels[-1]
            .groupBy("label", suffix(lower_order).alias("key"))
            .agg(count("*").alias("n"))
        )
        levels.append(continuation_counts.withColumn("order", lit(lower_order)))
    ngrams = scratch.keep(
        reduce(DataFrame.union, levels).withColumn(
            "context", shiftrightunsigned(key, SYMBOL_BITS)
        )
    )

    n1, n2 = count_if(n == 1), count_if(n == 2)
    discount = least(greatest((n1 + 1) / (n1 + 2 * n2 + 1.5), lit(0.1)), lit(0.95))
    discounts = ngrams.groupBy("label", "order").agg(discount.alias("discount"))
    contexts = ngrams.groupBy("label", "order", "context").agg(
        F.sum(n).alias("total"), count("*").alias("followers")
    )
    contexts = join_lookup(contexts, discounts, ["label", "order"])
    contexts = scratch.keep(
        contexts.withColumn("spare", col("discount") * col("followers") / col("total"))
    )
    ngrams = join_lookup(ngrams, contexts, ["label", "order", "context"])

    terms = [
        contexts.select(
            "label", (2 * order + 1).alias("part"), "context", -log("spare")
        )
    ]
    backoff_prob = col("spare") * col("shorter")
    probability = (n - col("discount")) / col("total") + backoff_prob
    level = ngrams.filter(order == 1).withColumn(
        "shorter", lit(float(np.exp(-UNSEEN_COST)))
    )
    for current_order in range(1, ORDER + 1):
        level = scratch.keep(
            level.select(
                "label",
                "key",
                probability.alias("chance"),
                backoff_prob.alias("backed_off"),
            )
        )
        terms.append(
            level.select(
                "label",
                lit(2 * current_order),
                "key",
                log("backed_off") - log("chance"),
            )
        )
        if current_order < ORDER:
            suffix_probs = level.select(
                "label", key.alias("suffix"), col("chance").alias("shorter")
            )
            next_ngrams = ngrams.filter(order == current_order + 1).withColumn(
                "suffix", suffix(current_order)
            )
            level = join_lookup(next_ngrams, suffix_probs, ["label", "suffix"])
    return reduce(DataFrame.union, terms).toDF("label", "part", "key", "cost")
