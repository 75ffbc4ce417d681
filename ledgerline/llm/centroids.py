"""k-means clustering of embeddings in exact integers, with built-in Spark expressions only.

Components are turned into integers, so every run gives the same clusters
however Spark splits the table.  A round compares each vector with the literal
centroids and sums the components of every cluster, which Spark does before it
shuffles: a cluster that holds a third of all vectors costs one row per task.
Only the centroids pass the driver.

A vector takes part if it has the right number of components, none of them
NULL, NaN or beyond ``LARGEST``; a squared distance then fits 64 bits.  With
fewer vectors than clusters there are fewer clusters.  An empty table has none.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

#: Components become ``floor(SCALE * x)``; the largest allowed size of ``x``.
SCALE, LARGEST = 256, 1 << 19


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    """``(vec_id, vector, square)`` of the vectors that take part; ``square`` is the sum of the squared components."""
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    kept = vectors.filter(usable).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))
    return kept.withColumn("square", F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x))


def nearest(centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the centroid nearest to ``vector``; of equally near ones the first.

    The squared distance is put together from both squares and the product,
    which takes the fewest steps per component.
    """
    rows = [f"struct(array({', '.join(f'{x}L' for x in c)}) AS at, {sum(x * x for x in c)}L AS square)" for c in centroids]
    literal = f"CAST(array({', '.join(rows)}) AS ARRAY<STRUCT<at: ARRAY<BIGINT>, square: BIGINT>>)"
    product = "aggregate(zip_with(vector, c.at, (a, b) -> a * b), 0L, (total, p) -> total + p)"
    return F.expr(f"array_min(transform({literal}, (c, n) -> struct(square + c.square - 2 * {product} AS distance, n AS cluster)))")


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """The cluster of every vector that takes part, its squared distance and each cluster's and the total inertia.

    The first centroids are the vectors whose ids have the smallest digests
    under ``seed``.  A cluster that becomes empty keeps its centroid.  An inertia
    beyond 64 bits is NULL.
    """
    spark = vectors.sparkSession
    whole = stage(integer_vectors(vectors, id_col, vector_col, dims), "integer-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r["vector"]) for r in whole.orderBy(drawn, "vector").limit(clusters).collect()]
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(dims)]
    for _ in range(rounds):
        near = whole.select("vector", nearest(centroids)["cluster"].alias("cluster"))
        for cluster, count, *totals in near.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[cluster] = [total // count for total in totals]

    found = stage(whole.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "clusters")
    inertia = {c: int(s) for c, s in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    rows = [
        (c, fits(own), fits(sum(inertia.values())), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c, own in inertia.items()
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.join(F.broadcast(spark.createDataFrame(rows, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the whole ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
