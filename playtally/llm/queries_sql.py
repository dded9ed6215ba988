"""DuckDB equivalents of the queries in `queries.py` that can be expressed in SQL."""

from playtally.llm.queries import CLUSTER_ITERATIONS, NUM_CLUSTERS, EMBEDDING_DIMENSIONS


def _assignment_cte(iteration: int) -> str:
    return f"""assigned_{iteration} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((v.value - c.value) * (v.value - c.value)) AS distance
        FROM components v JOIN centroids_{iteration} c USING (dimension) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""centroids_{iteration + 1} AS MATERIALIZED (
        SELECT cluster, dimension, coalesce((total - (total % size + size) % size) // size, value) AS value
        FROM centroids_{iteration} LEFT JOIN (
            SELECT cluster, dimension, sum(value) AS total, count(*) AS size
            FROM components JOIN assigned_{iteration} USING (vec_id) GROUP BY ALL) USING (cluster, dimension))"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = {EMBEDDING_DIMENSIONS}
      AND len(list_filter(embedding, lambda x: isfinite(x))) = {EMBEDDING_DIMENSIONS}
),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS HUGEINT) AS value
    FROM kept
),
centroids_0 AS (
    SELECT cluster, dimension, value
    FROM (SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster FROM kept)
    JOIN components USING (vec_id) WHERE cluster < {NUM_CLUSTERS}
),
{", ".join(f"{_assignment_cte(iteration)}, {_centroid_update_cte(iteration)}" for iteration in range(CLUSTER_ITERATIONS))},
{_assignment_cte(CLUSTER_ITERATIONS)}
SELECT vec_id, CAST(cluster AS INT) AS cluster, CAST(distance AS BIGINT) AS distance,
       CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
       CAST(sum(distance) OVER () AS BIGINT) AS inertia, centroid_sha256
FROM assigned_{CLUSTER_ITERATIONS} JOIN (
    SELECT cluster, sha256(string_agg(value, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids_{CLUSTER_ITERATIONS} GROUP BY cluster) USING (cluster)
"""
