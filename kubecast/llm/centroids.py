"""Exact k-means over integer vectors, with the dimensions split over tasks.

Vectors are stored as column blocks: a block holds a few thousand vectors' components of one
shard of dimensions.  In each round a block's task computes exact partial distances to its slice
of the centroids; ``reduceByKey`` adds the blocks of the same vectors and the nearest centroid is
picked.  Only these choices travel back to the column blocks, which stay where they are, and each
shard updates its own slice of the centroids.  No task and no message holds more than one block or
the centroids, whose size is fixed by their number and the number of dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.rdd import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import checkpointed
from kubecast.sources.tables import read_table

# Scaled components up to this size keep every distance within a 64-bit integer.
LARGEST = 1 << 27


class Clustering(NamedTuple):
    """``members``: id, ``cluster`` and ``distance`` of each vector; ``centroids``: one row each."""

    members: DataFrame
    centroids: np.ndarray


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: float) -> DataFrame:
    """``id`` and ``v``: components as floor(scale * x), for vectors whose every component is usable.

    Vectors of another length, null or with a null or non-finite component are left out, as are
    those with a component so large that distances would exceed a 64-bit integer.
    """
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= LARGEST))
    kept = vectors.where((F.size(vector_col) == dims) & F.coalesce(usable, F.lit(False)))
    return kept.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded id hashes are smallest; equal ids are told apart by content."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(order.alias("h"), "v").orderBy("h", "v").limit(k).collect()
    return np.array([row.v for row in rows], dtype=np.int64)


def column_blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors by ``width`` dimensions; ids travel with the first shard."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                ids = part.column("id").to_pylist()
                shards = range(-(-values.shape[1] // width))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(shards), pa.int64()),
                        pa.array(list(shards), pa.int32()),
                        pa.array([ids if shard == 0 else [] for shard in shards], pa.list_(part.schema.field("id").type)),
                        pa.array([pack(values[:, shard * width : (shard + 1) * width]) for shard in shards], pa.binary()),
                    ],
                    ["chunk", "shard", "ids", "block"],
                )
                number += 1

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(cut, f"chunk long, shard int, ids array<{id_type}>, block binary")


def pack(values: np.ndarray) -> bytes:
    """A matrix in the smallest integer type that holds it, behind its type code and row count."""
    small = next(t for t in ("<i2", "<i4", "<i8") if (values == values.astype(t)).all())
    return small.encode() + len(values).to_bytes(4, "little") + np.ascontiguousarray(values, dtype=small).tobytes()


def unpack(data: bytes) -> np.ndarray:
    rows = int.from_bytes(data[3:7], "little")
    return np.frombuffer(data, dtype=data[:3].decode(), offset=7).reshape(rows, -1).astype(np.int64)


class PartialDistances(NamedTuple):
    """Distances of a block's vectors to all centroids over some of the dimensions.

    Kept as each vector's least distance and what the others add to it, in the smallest type that
    holds it, so the shuffle carries about two bytes per vector and centroid.
    """

    least: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, distances: np.ndarray) -> PartialDistances:
        least = distances.min(axis=1)
        rest = distances - least[:, None]
        return cls(least, rest.astype(np.min_scalar_type(rest.max(initial=0))))

    def full(self) -> np.ndarray:
        return self.rest.astype(np.int64) + self.least[:, None]


def partial_distances(block: np.ndarray, centroids: np.ndarray) -> PartialDistances:
    """Exact squared distances over the block's dimensions."""
    largest = max(np.abs(block).max(initial=0), np.abs(centroids).max(initial=0), 1)
    if int(largest) ** 2 * block.shape[1] < 1 << 52:  # doubles are exact here, and faster
        products = (block.astype(float) @ centroids.T.astype(float)).astype(np.int64)
    else:
        products = block @ centroids.T
    return PartialDistances.of((block**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1))


def nearest(distances: PartialDistances) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one on ties) and its distance, per vector."""
    full = distances.full()
    chosen = full.argmin(axis=1)
    return chosen.astype(np.min_scalar_type(full.shape[1])), full[np.arange(len(full)), chosen]


def assign(blocks: RDD, centroids: np.ndarray, width: int, tasks: int) -> RDD:
    """(chunk, (clusters, distances)): each block adds its dimensions' share of the distances."""

    def partial(item):
        (chunk, shard), block = item
        return chunk, partial_distances(unpack(block), centroids[:, shard * width : (shard + 1) * width])

    summed = blocks.map(partial).reduceByKey(lambda a, b: PartialDistances.of(a.full() + b.full()), tasks)
    return summed.mapValues(nearest)


def updated_slices(blocks: RDD, clusters: RDD, centroids: np.ndarray, width: int, tasks: int) -> np.ndarray:
    """New centroids: every shard averages its own dimensions over the members of each cluster."""
    k, dims = centroids.shape
    shards = range(-(-dims // width))
    # Only the choices are shuffled; the blocks already lie in the partitions of their keys.
    to_blocks = clusters.flatMap(lambda item: [((item[0], shard), item[1][0]) for shard in shards]).partitionBy(tasks)

    def sums(item):
        (_, shard), (block, chosen) = item
        values, total = unpack(block), np.zeros((k, min(width, dims - shard * width)), dtype=np.int64)
        np.add.at(total, chosen, values)
        return shard, (total, np.bincount(chosen, minlength=k))

    def new_slice(item):
        shard, (total, count) = item
        old = centroids[:, shard * width : (shard + 1) * width]
        return shard, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], old)

    added = blocks.join(to_blocks, tasks).map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(shards))
    slices = dict(added.map(new_slice).collect())  # as large as the centroids
    return np.hstack([slices[shard] for shard in shards])


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    rounds: int,
    dims: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256,
    seed: int = 2,
    width: int = 32,
    block_rows: int = 4096,
) -> Clustering:
    """Lloyd's algorithm over ``floor(scale * x)``, exact in every step.

    Starts from the ``k`` vectors with the smallest seeded id hashes.  Each of ``rounds`` rounds
    assigns every vector to its nearest centroid (the smaller number on ties) and replaces each
    non-empty centroid by the floor of its members' mean; then vectors are assigned once more.
    ``integer_vectors`` says which vectors take part; with fewer than ``k`` there are as many
    centroids as vectors, with none both results are empty.  Repeated rows and null ids count like
    any other.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, id_col, vector_col, dims, scale)
    centroids = first_centroids(usable, k, seed)
    stored = checkpointed(column_blocks(usable, width, block_rows))
    schema = "chunk long, clusters array<int>, distances array<long>"
    if not len(centroids):
        assigned = spark.createDataFrame([], schema)
    else:
        tasks = stored.rdd.getNumPartitions()
        keyed = stored.select("chunk", "shard", "block").rdd.map(lambda row: ((row.chunk, row.shard), bytes(row.block)))
        blocks = keyed.partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(rounds):
            centroids = updated_slices(blocks, assign(blocks, centroids, width, tasks), centroids, width, tasks)
        rows = assign(blocks, centroids, width, tasks).map(lambda item: (item[0], item[1][0].tolist(), item[1][1].tolist()))
        assigned = checkpointed(spark.createDataFrame(rows, schema))
        blocks.unpersist()
    ids = stored.where("shard = 0").select("chunk", "ids")
    each = F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("clusters").alias("cluster"), F.col("distances").alias("distance")))
    return Clustering(assigned.join(ids, "chunk").select(each).withColumnRenamed("id", id_col), centroids)


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 40, rounds: int = 5, dims: int = 64) -> DataFrame:
    """Cluster of every embedding, with each cluster's and the whole table's inertia and a centroid digest."""
    members, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"), k, rounds, dims)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = members.agg(F.sum("distance").alias("inertia"))
    # One row per centroid, whatever the number of vectors.
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(whole))
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
