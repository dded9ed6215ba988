"""Iterative graph algorithms built on joins and aggregations, with lineage truncated after every pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from playtally.operators.frames import union_by_name
from playtally.operators.skew import (
    ids_fit_broadcast,
    join_dimension,
    join_lookup,
    number_rows,
)
from playtally.workspace import Scratch, materialize

_PULL_UNITS = 1_000_000
_BLOCK_BITS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its connected `component`. The smallest node itself has no row.

    `links` has the columns `node` and `other`. Large-star and small-star steps alternate (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014), so the number of passes grows only
    logarithmically with path length. Edges always point from the larger node to the smaller.
    """
    node, other = col("node"), col("other")
    with Scratch(links.sparkSession) as scratch:
        oriented_edges = links.select(
            greatest(node, other).alias("node"), least(node, other).alias("other")
        )
        edges = scratch.keep(oriented_edges.filter(node != other).distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("other", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    parents = _min_neighbours(edges).withColumnRenamed("node", "other")
    edges_with_min = join_lookup(edges, parents, ["other"], "left")
    return edges_with_min.select(
        "node", coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges), ["node"])
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return edges_with_min.select(
        source.alias("node"), col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf (one outgoing edge and no others) or a root (only incoming edges)."""
    endpoints = edges.select("node", lit(1).alias("out")).union(
        edges.select("other", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("out").alias("out"), count("*").alias("all")
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.004,
    steps_per_pass: int = 5,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` over `edges` (`source`, `target`, `weight`).

    With probability 1 - `damping`, and always from a dangling node, the random walk teleports to a uniformly
    chosen node. The scores are proportional to the solution of x = 1 + A x, where A is the damped
    transition matrix. If one step changes no x by more than `tolerance`, then every x, however small,
    has a relative error of at most `tolerance`, and every score at most twice that.

    Both endpoints of every edge must be in `nodes`. Nodes are first assigned sequential IDs, so that the
    iterations do not shuffle node names and each score takes eight bytes in a broadcast.
    """
    with Scratch(nodes.sparkSession) as scratch:
        numbered_nodes = number_rows(
            nodes.select("node", lit(0).alias("all")), ["all"], [col("node")], "place"
        )
        node_ids = scratch.keep(
            numbered_nodes.select(
                col("node").alias("name"), (col("place") - 1).alias("node")
            )
        )
        out_weights = edges.groupBy(col("source").alias("name")).agg(
            F.sum("weight").alias("outgoing")
        )
        sources = scratch.keep(
            node_ids.join(out_weights, "name").toDF("source", "from", "outgoing")
        )
        out_edges = join_dimension(edges, sources, ["source"]).select(
            "from", "target", "weight", "outgoing"
        )
        transitions = join_dimension(
            out_edges, node_ids.toDF("target", "to"), ["target"]
        ).drop("target")
        # Partition edges by target so that each step can combine contributions map-side before the shuffle.
        transitions = scratch.keep(transitions.hint("rebalance", "to"))
        teleport_scores = node_ids.select("node", lit(1.0).alias("x"))
        # A packed score is half the estimated size of an ID. If all can be broadcast, edges are never reshuffled.
        can_broadcast = ids_fit_broadcast(nodes.sparkSession, node_ids.count() // 2)

        def compute_contributions(scores: DataFrame) -> DataFrame:
            if can_broadcast:
                scored_edges = _with_packed_scores(transitions, scores)
            else:
                scored_edges = join_lookup(
                    transitions, scores.toDF("from", "x").hint("merge"), ["from"]
                )
            damped_weight = damping * col("weight") / col("outgoing")
            return scored_edges.select(
                col("to").alias("node"), (col("x") * damped_weight).alias("x")
            ).union(teleport_scores)

        scores = teleport_scores
        while True:
            for _ in range(steps_per_pass - 1):
                scores = (
                    compute_contributions(scores)
                    .groupBy("node")
                    .agg(F.sum("x").alias("x"))
                )
            scores = scratch.keep(scores)
            last_step = union_by_name(
                [
                    compute_contributions(scores),
                    scores.withColumnRenamed("x", "previous"),
                ]
            )
            score_pairs = scratch.keep(
                last_step.groupBy("node").agg(
                    *[F.sum(c).alias(c) for c in ("x", "previous")]
                )
            )
            delta = col("x") - col("previous")
            max_delta, mean_delta, total = score_pairs.agg(
                F.max(F.abs(delta)), avg(delta), F.sum("x")
            ).first()
            if max_delta is None or max_delta <= tolerance:
                named_scores = score_pairs.join(node_ids.hint("merge"), "node")
                return materialize(
                    named_scores.select("name", col("x") / lit(total)).toDF(
                        "node", "score"
                    )
                )
            # The total mass converges slowest, so correct it directly: after this rescaling, the
            # previous scores lose exactly as much mass per step as teleportation adds.
            scores = score_pairs.select(
                "node", (1 + (col("x") - 1) / (1 - mean_delta)).alias("x")
            )


def _with_packed_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the score `x` of each transition's `from` node. Scores are broadcast as arrays of consecutive node IDs."""
    sorted_scores = sort_array(collect_list(struct("node", "x")))["x"]
    blocks = scores.groupBy(shiftright("node", _BLOCK_BITS).alias("block")).agg(
        sorted_scores.alias("xs")
    )
    joined = transitions.join(
        broadcast(blocks), shiftright("from", _BLOCK_BITS) == col("block")
    )
    return joined.select(
        *transitions.columns,
        get("xs", (col("from") % 2**_BLOCK_BITS).cast("int")).alias("x"),
    )


def propagate_labels(edges: DataFrame, passes: int = 3) -> DataFrame:
    """Assign a community `label` to each `node` in `edges` (`source`, `target`, `weight`), treated as undirected.

    Each node starts with the smaller of its own ID and its strongest neighbour's, then repeatedly adopts
    the label with the highest total weight among its neighbours. Weights are normalized by both endpoints'
    degrees, so that a hub, such as a hit played alongside everything, does not absorb all communities.
    """

    def argmax_by_weight(label_col: str) -> Column:
        return min_by(label_col, struct(-col("pull"), label_col))

    directions = [("source", "target"), ("target", "source")]
    endpoints = [
        struct(col(node).alias("node"), col(other).alias("other"))
        for node, other in directions
    ]
    with Scratch(edges.sparkSession) as scratch:
        symmetric_edges = edges.select("weight", inline(array(endpoints)))
        links = scratch.keep(
            symmetric_edges.groupBy("node", "other").agg(
                F.sum("weight").alias("weight")
            )
        )
        degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
        with_degrees = join_lookup(
            join_lookup(links, degrees, ["node"]),
            degrees.toDF("other", "other_degree"),
            ["other"],
        )
        # Integer sums are order-independent, so a retried task picks the same labels.
        normalized_weight = ceil(
            _PULL_UNITS * col("weight") / sqrt("degree") / sqrt("other_degree")
        )
        normalized_edges = scratch.keep(
            with_degrees.select("node", "other", normalized_weight.alias("pull"))
        )

        labels = normalized_edges.groupBy("node").agg(
            least("node", argmax_by_weight("other")).alias("label")
        )
        for _ in range(passes):
            labels = (
                join_lookup(
                    normalized_edges,
                    labels.withColumnRenamed("node", "other"),
                    ["other"],
                )
                .groupBy("node", "label")
                .agg(F.sum("pull").alias("pull"))
                .groupBy("node")
                .agg(argmax_by_weight("label").alias("label"))
            )
        return materialize(labels)
