"""Exact k-means clusters of integer vectors, by a progressive search over Walsh-Hadamard coefficients.

The transform of a vector holds sums and differences of its components, from coarse (the sum of all) to
fine. It keeps distances: squared differences of all coefficients add up to the squared distance times
the number of components, in integers without any rounding. So a search can add them up from coarse to
fine and drop every centroid whose sum so far already exceeds the whole distance of another one. Those
left at the end have all their coefficients added, so that results and ties are those of a full search.

Vectors are transformed once and stored. Each round reads them, and each task returns one sum per
cluster: what reaches the driver is bounded by clusters times components.

Results for unusual rows: vectors that are NULL, of another length, or with NULL or non-finite components
take no part. Repeated vectors are clustered one by one. With fewer vectors than clusters, each is a
centroid. An empty table gives no rows. Components of more than 2^24 after scaling raise an error, as
distances might not fit into 64 bits. Only the id and the vector are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import bound_arrow_batches
from cartsentry.session import cut_lineage

_LARGEST = 1 << 24
_FIRST = 4


def walsh(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, coefficients ordered by their number of sign changes.

    Applied to its own unordered result it gives the vector times its length.
    """
    return _butterflies(vectors)[:, _order(vectors.shape[1])]


def _butterflies(vectors: np.ndarray) -> np.ndarray:
    n, size = vectors.shape
    step = 1
    while step < size:
        pairs = vectors.reshape(n, -1, 2, step)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([a + b, a - b], axis=2).reshape(n, size)
        step *= 2
    return vectors


def _order(size: int) -> np.ndarray:
    signs = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(axis=0), kind="stable")


def inverse_walsh(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    plain = np.empty_like(coefficients)
    plain[:, _order(coefficients.shape[1])] = coefficients
    return _butterflies(plain) // coefficients.shape[1]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per transformed vector, the nearest transformed centroid (of equals the first) and the squared distance."""
    n, size = vectors.shape
    k = len(centroids)
    sums = ((vectors[:, None, :_FIRST] - centroids[None, :, :_FIRST]) ** 2).sum(axis=2)
    # The whole distance of the centroid that looks best so far bounds all others.
    bound = ((vectors - centroids[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, at = np.nonzero(sums <= bound[:, None])
    sums = sums[row, at]
    done = min(_FIRST, size)
    while done < size:
        block = slice(done, 2 * done)
        sums = sums + ((vectors[row, block] - centroids[at, block]) ** 2).sum(axis=1)
        left = sums <= bound[row]
        row, at, sums = row[left], at[left], sums[left]
        done *= 2
    best = np.lexsort((at, sums, row))
    first = best[np.searchsorted(row[best], np.arange(n))]
    return at[first], sums[first] // size


def _matrix(lists: pa.Array, size: int, dtype) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, size)


def _transform(size: int, scale: float):
    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(scale * _matrix(batch.column(1), size, np.float64))
            if scaled.size and np.abs(scaled).max() > _LARGEST:
                raise ValueError(f"a vector has components beyond {_LARGEST / scale}")
            coefficients = walsh(scaled.astype(np.int64)).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(scaled) + 1, dtype=np.int32) * size, coefficients.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "c"])
    return transformed


def _cluster_sums(centroids: np.ndarray):
    """Per cluster of a task, the number of its vectors (at position -1) and the sum of each coefficient."""
    k, size = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size, np.int64)
            at, _ = nearest(vectors, centroids)
            np.add.at(total, at, np.concatenate([np.ones((len(at), 1), np.int64), vectors], axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), size + 1)), pa.array(np.tile(np.arange(-1, size), k)), pa.array(total.ravel())],
            names=["cluster", "position", "total"])
    return summed


def _assign(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, distance = nearest(_matrix(batch.column(1), centroids.shape[1], np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])
    return assigned


def cluster_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int = 64, clusters: int = 16, rounds: int = 3,
                    scale: float = 64, first: Column | None = None) -> DataFrame:
    """One row per vector of ``size`` components, a power of two: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors lowest in
    the column ``first`` (by default a digest of the id), which also numbers the clusters.
    """
    if size & (size - 1):
        raise ValueError("the number of components must be a power of two")
    spark = rows.sparkSession
    bound_arrow_batches(spark)
    vector = F.col(vector_col)
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    start = F.sha2(F.col(id_col).cast("string"), 256) if first is None else first
    kept = rows.where(usable).select(F.col(id_col).alias("id"), vector.alias("v"), start.alias("start"))
    id_type = kept.schema["id"].dataType.simpleString()
    changed = _transform(size, scale)
    vectors = cut_lineage(kept.select("id", "v").mapInArrow(changed, f"id {id_type}, c array<int>"))

    chosen = kept.orderBy(F.col("start").asc_nulls_last(), "v").limit(clusters).select("start", "v")
    taken = chosen.mapInArrow(changed, "id string, c array<int>").collect()
    if not taken:
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    centroids = np.array([r["c"] for r in taken], dtype=np.int64)
    for _ in range(rounds):
        totals = vectors.select("c").mapInArrow(_cluster_sums(centroids), "cluster long, position long, total long")
        sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for cluster, position, total in totals.groupBy("cluster", "position").agg(F.sum("total")).collect():
            sums[cluster, position + 1] = total
        filled = sums[:, 0] > 0
        means = inverse_walsh(sums[filled, 1:]) // sums[filled, :1]
        centroids[filled] = walsh(means)

    assigned = cut_lineage(vectors.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    parts = [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(inverse_walsh(centroids).tolist())]
    summary = spark.createDataFrame(parts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of all embeddings, each centroid given by a digest of its components."""
    clusters = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding",
                               first=F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.withColumn("centroid_sha256", digest).drop("centroid")
