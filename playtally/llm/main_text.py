"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

`markup` parses a page, `wrappers` merges pages into wrappers, and `article` selects the slots to keep.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.llm import markup
from playtally.llm.article import select_article_blocks
from playtally.llm.columns import unique_column_name
from playtally.llm.tasks import map_batches, pieces, prepare_executors, sanitise_text
from playtally.llm.wrappers import Inference, Pattern, from_json, merge, to_json
from playtally.operators.frames import union_by_name
from playtally.workspace import materialize

_MAX_CACHED_HOSTS = 256
_NUM_SALTS = 32
# Target pages per salted group. The group size grows as needed so that at most _MAX_SPLIT_HOSTS hosts are split.
_PAGES_PER_GROUP = 1000
_MAX_SPLIT_HOSTS = 2**15
_WRAPPERS_SCHEMA = "host string, wrapper string"


def infer_wrappers(pages: DataFrame, max_patterns: int | None = 1000) -> DataFrame:
    """Infer a JSON `wrapper` for each `host` from the `html` of all its pages.

    A wrapper with more than `max_patterns` patterns has its rarest ones pruned, except those found in at least
    a tenth of its pages; None disables pruning. Each task merges its own pages, and the partial wrappers are
    aggregated in two stages, so even a host with a third of all pages never has its pages shuffled or collected.
    """
    max_patterns = math.inf if max_patterns is None else max_patterns

    def to_record_batch(wrappers: dict[str, Inference]) -> pa.RecordBatch:
        texts = [to_json(inference.wrapper()) for inference in wrappers.values()]
        return pa.record_batch(
            {
                "host": pa.array(list(wrappers), pa.string()),
                "wrapper": pa.array(texts, pa.string()),
            }
        )

    def infer_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrappers = defaultdict(lambda: Inference(max_patterns))
        for host, html in _rows(batches):
            page, _ = markup.parse(html, numbered=False)
            wrappers[host].add(page)
            if len(wrappers) > _MAX_CACHED_HOSTS:
                yield to_record_batch(wrappers)
                wrappers.clear()
        yield to_record_batch(wrappers)

    def merge_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for host, rows in groupby(_rows(batches), key=lambda row: row[0]):
            partials = (from_json(wrapper) for _, wrapper in rows)
            yield to_record_batch(
                {host: reduce(Inference.add, partials, Inference(max_patterns))}
            )

    host_pages = pages.select(
        _host_column().alias("host"), sanitise_text("html").alias("html")
    ).filter(col("host").isNotNull())
    wrappers = map_batches(host_pages, infer_partial_wrappers, _WRAPPERS_SCHEMA)
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_NUM_SALTS))],
        ["host"],
    ):
        by_host = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(by_host, merge_partial_wrappers, _WRAPPERS_SCHEMA)
    return wrappers


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = 2**25,
) -> DataFrame:
    """Add a `text` column with the article's blocks in page order, one per line.

    `wrappers` defaults to those inferred from `pages`. A page with no host or wrapper serves as its own
    wrapper, as does any part of a page that the wrapper lacks. Null or empty `html` and pages with no
    article yield an empty string; there is no limit on page length or depth. Ties between containers go
    to the first. Duplicate rows are preserved and do not count as evidence of a template, and empty input
    gives empty output. An existing `text` column is overwritten, and all others are kept.

    The wrappers that cover the most pages per byte are broadcast, up to `max_broadcast_bytes`, and only
    the remaining pages are shuffled. The result is the same either way.
    """
    prepare_executors(pages.sparkSession)
    wrappers = materialize(
        (infer_wrappers(pages) if wrappers is None else wrappers)
        .select("host", "wrapper")
        .dropna()
    )
    size_bytes = octet_length("host") + octet_length("wrapper")
    if (wrappers.agg(F.sum(size_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return _extract_with_broadcast(pages, wrappers)

    wrapper_stats = wrappers.join(
        pages.groupBy(_host_column().alias("host")).agg(count("*").alias("pages")),
        "host",
    )
    wrapper_stats = materialize(
        wrapper_stats.withColumn("merit", floor(8 * log2(col("pages") / size_bytes)))
    )
    tiers = sorted(
        wrapper_stats.groupBy("merit").agg(F.sum(size_bytes).alias("bytes")).collect(),
        reverse=True,
    )
    running_bytes = accumulate(tier.bytes for tier in tiers)
    in_budget = col("merit").isin(
        [
            tier.merit
            for tier, total in zip(tiers, running_bytes)
            if total <= max_broadcast_bytes
        ]
    )

    host_col = unique_column_name(pages, "wrapped_host")
    broadcast_hosts = broadcast(
        wrapper_stats.filter(in_budget).select(col("host").alias(host_col))
    )
    joined = pages.join(broadcast_hosts, _host_column() == col(host_col), "left")
    skip_shuffle = col(host_col).isNotNull() | _host_column().isNull()
    unshuffled = _extract_with_broadcast(
        joined.filter(skip_shuffle).drop(host_col), wrapper_stats.filter(in_budget)
    )
    return unshuffled.union(
        _extract_with_salted_groups(
            joined.filter(~skip_shuffle).drop(host_col),
            wrapper_stats.filter(~in_budget),
        )
    )


def main_text(html: str, wrapper: Pattern | None) -> str:
    """Extract the article text of one page by aligning its blocks with the wrapper's slots."""
    page, blocks = markup.parse(html)
    return "\n".join(
        blocks[index] for index in select_article_blocks(merge(wrapper or page, page))
    )


def _extract_with_broadcast(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by broadcasting `wrappers`. The caller must check that they are small enough."""
    bc_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(wrappers.select("host", "wrapper").collect())
    )

    @arrow_udf("string")
    def extract(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        rows = _rows([pa.record_batch({"host": hosts, "html": htmls})])
        return pa.array(
            [
                main_text(html, _parse_wrapper(bc_wrappers.value.get(host)))
                for host, html in rows
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(_host_column(), sanitise_text("html")))


def _extract_with_salted_groups(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text with a salted shuffle. Each wrapper is replicated once per salt and sorted before its host's pages."""
    host_pages = pages.withColumn("text", lit("")).select(
        struct("*").alias("page"), _host_column().alias("host")
    )
    counts = materialize(host_pages.groupBy("host").count())
    group_size = max(
        _PAGES_PER_GROUP,
        (counts.agg(F.sum("count")).first()[0] or 0) / _MAX_SPLIT_HOSTS,
    )
    skewed_hosts = broadcast(
        counts.select("host", ceil(col("count") / group_size).alias("groups")).filter(
            "groups > 1"
        )
    )
    num_salts = coalesce("groups", lit(1))
    page_hash = xxhash64(
        *[
            col("page")[name]
            for name in ("page_id", "url", "html")
            if name in pages.columns
        ]
    )
    page_rows = host_pages.join(skewed_hosts, "host", "left").select(
        "host", "page", pmod(page_hash, num_salts).alias("salt")
    )
    salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    wrapper_rows = wrappers.join(skewed_hosts, "host", "left").select(
        "host", "wrapper", salts
    )
    ordered = (
        union_by_name([page_rows, wrapper_rows])
        .repartition("host", "salt")
        .sortWithinPartitions("host", isnull("wrapper"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_wrapper = {}
        for batch in batches:
            texts = []
            for host, wrapper, html in _rows([batch.drop_columns("page")]):
                if wrapper is None:
                    texts.append(
                        main_text(html, _parse_wrapper(current_wrapper.get(host)))
                    )
                else:
                    current_wrapper = {host: wrapper}
            yield pa.record_batch(
                {
                    "page": batch["page"].drop_null(),
                    "text": pa.array(texts, pa.string()),
                }
            )

    inputs = ordered.select(
        "page", "host", "wrapper", sanitise_text("page.html").alias("html")
    )
    extracted = inputs.mapInArrow(
        extract, StructType([inputs.schema["page"]]).add("text", "string")
    )
    return extracted.select(
        col("page").withField("text", col("text")).alias("page")
    ).select("page.*")


@lru_cache(_MAX_CACHED_HOSTS)
def _parse_wrapper(wrapper: str | None) -> Pattern | None:
    return from_json(wrapper) if wrapper else None


def _host_column() -> Column:
    host = regexp_extract(
        lower(sanitise_text("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,253})",
        1,
    )
    return nullif(host, lit(""))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in pieces(batch, batch.column_names[-1]):
            yield from zip(*(column.to_pylist() for column in chunk.columns))
