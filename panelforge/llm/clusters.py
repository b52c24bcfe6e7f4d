"""Exact k-means over many vectors, with few distances computed after the first round.

Each vector keeps a lower bound on its distance to every centroid but its own. When centroids
move, the bound loosens by what a moved centroid can gain on any vector in the ball around the
cluster. In the plane through the ball's centre and the centroid's old and new place this is the
drift times the cosine of the smallest angle between the drift and a vector of the ball, so a
centroid that moves sideways or away costs little or nothing. Only vectors whose own centroid is
not surely nearer than the bound are compared with all centroids. Vectors and centroids are
integers, so every distance that decides is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.vectors import checked, matrix, whole_numbers
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

#: Bounds are floating-point numbers; a vector is scanned unless they decide by more than this share.
_MARGIN = 1e-6
#: Distances are summed in 64-bit integers, and roots are taken in floating-point numbers.
_LARGEST = 1 << 24

_STATE = "vec_id long, vector array<int>, cluster int, distance long, bound double, scans int"


def first_centroids(vectors: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """The vectors of the ``k`` least hashes of seed and vec_id, in this order."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    found = vectors.where("vec_id is not null").orderBy(order, "vector").limit(k).collect()
    return np.array([r.vector for r in found], np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, by how much the distance to any other centroid can have shrunk for its vectors.

    ``radius`` is the greatest distance of a cluster's vectors to its centroid ``before`` the move.
    For a vector x and a centroid that moved from a to b, |x - a| - |x - b| is at most |b - a| times
    the cosine of the angle at the middle of a and b between x and b. The ball around the cluster
    lies in a cone from there, so its least angle follows from the centre's angle and the radius.
    """
    drift = after - before
    length = np.linalg.norm(drift, axis=1)
    out = np.zeros(len(before))
    for i, centre in enumerate(before):
        to_centre = centre - (before + after) / 2
        away = np.linalg.norm(to_centre, axis=1)
        cosine = (to_centre * drift).sum(axis=1) / np.maximum(away * length, 1e-300)
        angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(np.minimum(1, radius[i] / np.maximum(away, 1e-300)))
        gain = np.where(away <= radius[i], length, length * np.cos(np.clip(angle, 0, np.pi / 2)))
        out[i] = np.delete(gain, i).max(initial=0)
    return out


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest centroids (ties: the first), squared distances, new bounds, and which vectors were scanned.

    ``cluster`` is each vector's last centroid, ``bound`` a distance that no other centroid comes below.
    """
    cluster, bound = cluster.copy(), bound.copy()
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    gap = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(float))
    np.fill_diagonal(gap, np.inf)
    own = np.sqrt(distance.astype(float))
    bound = np.maximum(bound, gap.min(axis=1)[cluster] - own)
    scanned = own * (1 + _MARGIN) >= bound * (1 - _MARGIN)
    rows = np.flatnonzero(scanned)
    if len(rows):
        all_distances = np.stack([((vectors[rows] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        cluster[rows] = all_distances.argmin(axis=1)
        distance[rows] = all_distances.min(axis=1)
        np.put_along_axis(all_distances, cluster[rows, None], np.iinfo(np.int64).max, axis=1)
        bound[rows] = np.sqrt(all_distances.min(axis=1).astype(float))
    return cluster, distance, bound, scanned


def _assigned(state: DataFrame, centroids: np.ndarray, loose: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            old = batch.column("cluster").to_numpy()
            cluster, distance, bound, scanned = assign(matrix(batch.column("vector")), centroids, old, batch.column("bound").to_numpy() - loose[old])
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "cluster": pa.array(cluster, pa.int32()),
                "distance": pa.array(distance), "bound": pa.array(bound), "scans": pa.array(batch.column("scans").to_numpy() + scanned, pa.int32())})

    return write_parquet(state.mapInArrow(run, _STATE), run_folder(state.sparkSession, "clustered_vectors"))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, dims: int = 64, seed: int = 1) -> DataFrame:
    """k-means over ``vectors(vec_id, embedding)``: one row for each vector with ``dims`` finite components.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256, scans``. Components
    are multiplied by ``scale`` and rounded down. Centroids start as the vectors with the ``k`` least
    hashes; each of ``rounds`` rounds assigns all vectors (ties: the smaller number) and moves each
    centroid to its vectors' mean, rounded down; a last assignment follows. Distances are squared;
    inertia is their sum. ``scans`` says how often a vector was compared with all centroids.

    Other vectors have no row, and without any there is no result. Repeated rows count each; rows
    without a vec_id take part, but never start a centroid. Other columns are not looked at. A
    component beyond 2^24 after scaling raises an error, as sums might overflow.
    """
    usable = vectors.select("vec_id", whole_numbers("embedding", scale, dims).alias("vector")).where("vector is not null")
    state = usable.select("vec_id", checked("vector", _LARGEST).alias("vector"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                          F.lit(0.0).alias("bound"), F.lit(0).alias("scans"))
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        return state.select("vec_id", "cluster", "distance", F.col("distance").alias("cluster_inertia"), F.col("distance").alias("inertia"),
                            F.lit("").alias("centroid_sha256"), "scans").where("false")
    loose = np.zeros(len(centroids))
    for _ in range(rounds):
        state = _assigned(state, centroids, loose)
        totals = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("furthest"),
                                              *[F.sum(F.col("vector")[d]).alias(f"s{d}") for d in range(dims)]).collect()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for row in totals:
            moved[row.cluster] = [row[f"s{d}"] // row.n for d in range(dims)]
            radius[row.cluster] = row.furthest ** 0.5
        loose = loosening(centroids.astype(float), moved.astype(float), radius)
        centroids = moved
    state = _assigned(state, centroids, loose)
    inertia = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, total in inertia.items()]
    facts = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "scans")
