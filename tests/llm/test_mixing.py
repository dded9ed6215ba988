import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from playtally.llm import mixing
from tests.llm import corpus
from tests.support import to_multiset, get_final_plan, records, table

WEIGHT_SCHEMA = "source string, weight double"


def group_by_source(df) -> dict[str, list[dict]]:
    rows_by_source = defaultdict(list)
    for row in records(df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(spark, "source string", zip(["b", None, "😀", "B", "￿", "", "b"]))
    weights = corpus.values(
        mixing.assign_cyclic_weights(docs, (5, 2, 1)), "weight", "source"
    )
    assert weights == {"": 5, "B": 2, "b": 1, "￿": 5, "😀": 2, None: 1}


def test_redistributes_excess_from_capped_targets_and_samples_in_key_order(spark):
    rng = random.Random(6)
    counts = {"tiny": 4, "small": 60, "medium": 300, "hot": 2000, "unweighted": 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = corpus.documents(
        spark,
        [
            (i, "w " * rng.randint(1, 19), None, source)
            for i, source in enumerate(sources)
        ],
    )
    weights = table(
        spark,
        WEIGHT_SCHEMA,
        [("tiny", 5), ("small", 0.4), ("medium", 1), ("hot", 2), ("absent", 9)],
    )
    mixed = mixing.mix_sources(docs, weights).withColumn(
        "key", mixing._log_sampling_key(lit(1.0), 0)
    )
    rows_by_source = group_by_source(mixed)

    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    remaining_budget = sum(sizes.values()) - 3 * (sizes["tiny"] + sizes["small"])
    targets = {
        "tiny": 3 * sizes["tiny"],
        "small": 3 * sizes["small"],
        "medium": remaining_budget / 3,
        "hot": 2 * remaining_budget / 3,
    }
    for source, source_rows in rows_by_source.items():
        target = targets.get(source, 0)
        assert {
            (row["source_size"], round(row["target"], 6)) for row in source_rows
        } == {(sizes[source], round(target, 6))}
        epochs, remainder = divmod(target, sizes[source])
        for row in sorted(source_rows, key=lambda row: row["key"]):
            assert row["copies"] == epochs + (
                remainder > 0 and 2 * remainder >= row["size"]
            )
            remainder -= row["size"]

    assert "Python" not in get_final_plan(mixed)
    assert to_multiset(mixing.mix_sources(docs.repartition(5), weights)) == to_multiset(
        mixed.drop("key")
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = corpus.documents(spark, [(i, "word", None, "only") for i in range(20_000)])
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    mixed = mixing.mix_sources(
        docs, table(spark, WEIGHT_SCHEMA, [("only", 1)]), quality, budget_share=0.05
    )
    sampled_ids = [row["doc_id"] for row in records(mixing.explode_copies(mixed))]
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(795, abs=45)


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    ).withColumn("size", lit("old"))
    mixed = mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, (5, 2, 1)),
        mixing.prose_quality("text"),
    )
    rows_by_source = group_by_source(mixed)
    assert sorted(row["size"] for row in rows_by_source["a"]) == [0, 0, 70_000]
    assert [(row["target"], row["copies"]) for row in rows_by_source["b"]] == [
        (3 * 85, 3)
    ] * 3
    assert [(row["source_size"], row["copies"]) for row in rows_by_source[None]] == [
        (40, 3)
    ] * 3
    corpus.assert_preserves_conflicting_columns(mixed)
    epochs = mixing.explode_copies(mixed).filter("doc_id = -7").select("epoch")
    assert to_multiset(epochs) == to_multiset([(1,), (2,), (3,)])


def test_samples_duplicate_rows_together_and_overwrites_existing_epoch_column(spark):
    docs = corpus.documents(spark, [(1, "two words", None, "a")] * 30).withColumn(
        "epoch", lit("old")
    )
    mixed = mixing.mix_sources(
        docs,
        table(spark, "source string, weight double", [("a", 1.0)]),
        budget_share=1.7,
    )
    assert to_multiset(mixing.explode_copies(mixed).select("epoch")) == to_multiset(
        [(1,), (2,)] * 30
    )
