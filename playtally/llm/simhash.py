"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints of their word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, xxhash64

from playtally.llm.columns import unique_column_name
from playtally.llm.hamming import BITS, find_spanning_edges
from playtally.llm.tasks import make_text_udf
from playtally.operators.graphs import connected_components
from playtally.operators.skew import join_dimension, join_lookup
from playtally.workspace import materialize

HASH_SEED = 42

# The largest batch of shingles that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of `text` as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts.
    Text shorter than `shingle_words` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Rows are connected when their fingerprints differ in at most `max_distance` bits, and `component_id`
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched
    like any other; text is never truncated. Duplicate rows are preserved. A row with a null id belongs
    to a component but is ignored when choosing its id. Empty input gives empty output, and other
    columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _groups(fingerprints, max_distance).select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    return join_lookup(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each `near_duplicate_groups` component.

    Null ids sort last, and rows with the same id and text are reduced to one.

    The rows to drop are identified by key, without the text. As long as those keys fit in a broadcast,
    only the text of exact duplicate rows is shuffled; otherwise all text is.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    key_col = unique_column_name(docs, "identity")
    grouped = join_lookup(
        fingerprints.groupBy(fingerprints.columns).count(),
        _groups(fingerprints, max_distance),
        ["fingerprint"],
    )
    row_key = concat_ws(":", "doc_id", "text_hash")
    is_first = row_key == concat_ws(":", "first.doc_id", "first.text_hash")
    duplicates = grouped.filter(~is_first | (col("count") > 1))
    duplicates = materialize(
        duplicates.select(row_key.alias(key_col), is_first.alias("is_first"))
    )

    keyed_docs = docs.withColumn(key_col, concat_ws(":", "doc_id", xxhash64("text")))
    unique_docs = join_dimension(
        keyed_docs, duplicates.select(key_col), [key_col], "left_anti"
    ).drop(key_col)
    if (repeated_keys := duplicates.filter("is_first").select(key_col)).isEmpty():
        return unique_docs
    return unique_docs.union(
        join_dimension(keyed_docs, repeated_keys, [key_col], "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    simhash_udf = make_text_udf(docs.sparkSession, fingerprint_batch, "long")
    text_hash = xxhash64("text").alias("text_hash")
    return materialize(
        docs.select("doc_id", text_hash, simhash_udf("text").alias("fingerprint"))
    )


def _groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to the `first` row of its component, deduplicating before any join."""
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "fingerprint"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = join_lookup(nodes, components, ["fingerprint"], "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    return join_lookup(members.drop("first"), representatives, ["component"]).drop(
        "component"
    )
