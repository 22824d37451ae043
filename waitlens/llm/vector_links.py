"""Near copies among embeddings, by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` are at a squared distance of at
most ``2 - 2c``. The vectors are rotated to their principal axes and split into
blocks of a few dimensions, and each block gets the part of that distance that
is its part of the variance. A pair within the whole distance is within its
part in at least one block, so a range join in each block finds every pair, and
the union is verified with the cosine in double precision.

The range join sorts vectors into slabs along a block's first axis, as wide as
the block's reach; only neighbouring slabs meet. Large slabs are cut into tiles
of bounded size, and two tiles are one group's work. A group returns for each
vector a count and a root, never pairs. Equal vectors are one with a count.

How much the slabs save depends on the data: embeddings that spread evenly in
all directions stay within reach of most slabs, and the work then grows with
the square of the number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.components import components
from waitlens.llm.samples import sample_rows
from waitlens.llm.tables import read
from waitlens.session import new_work_dir

BLOCK_DIMENSIONS = 16
#: Vectors from which the rotation is learned.
ROTATION_VECTORS = 4_000
#: Vectors of a tile, and of the stripe of it that is multiplied at once.
TILE, STRIPE = 16_384, 1_024


@dataclass
class Subspaces:
    """A rotation, its blocks of dimensions, and the squared distance allowed in each."""

    rotation: np.ndarray
    cuts: list[int]
    budgets: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors.astype(np.float64)
        return (unit / np.linalg.norm(unit, axis=1, keepdims=True)) @ self.rotation

    def block(self, rotated: np.ndarray, b: int) -> np.ndarray:
        return rotated[:, self.cuts[b] : self.cuts[b + 1]]

    def slabs(self, rotated: np.ndarray, b: int) -> np.ndarray:
        return np.floor(rotated[:, self.cuts[b]] / np.sqrt(self.budgets[b] * (1 + 1e-6))).astype(np.int64)


def find_subspaces(vectors: np.ndarray, cosine: float) -> Subspaces:
    """Principal axes of a sample of vectors, in blocks, with budgets proportional to variance."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    values, axes = np.linalg.eigh(unit.T @ unit / len(unit) + 1e-9 * np.eye(size))
    values, axes = values[::-1], axes[:, ::-1]
    cuts = [*range(0, size, BLOCK_DIMENSIONS), size]
    share = np.array([values[a:b].sum() for a, b in zip(cuts, cuts[1:])])
    share = np.maximum(share / share.sum(), 0.25 / len(share))  # a narrow block still has some reach
    return Subspaces(axes, cuts, (2 - 2 * cosine) * share / share.sum())


def link_tiles(a: np.ndarray, b: np.ndarray | None, block: int, spaces: Subspaces, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the linked pairs between two tiles (or within one) that ``block`` is the first to find."""
    ra = spaces.rotate(a)
    rb = ra if b is None else spaces.rotate(b)
    va, vb = a, a if b is None else b
    xa, xb = spaces.block(ra, block).astype(np.float32), spaces.block(rb, block).astype(np.float32)
    na, nb = (xa**2).sum(1), (xb**2).sum(1)
    reach = np.float32(spaces.budgets[block] * 1.0001 + 1e-6)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(xa), STRIPE):
        first = i if b is None else 0  # within a tile, each pair once
        near = xa[i : i + STRIPE] @ xb[first:].T
        near *= -2
        near += na[i : i + STRIPE, None]
        near += nb[None, first:]
        p, q = np.nonzero(near <= reach)
        p, q = p + i, q + first
        if b is None:
            p, q = p[p < q], q[p < q]
        for j in range(0, len(p), 1 << 16):
            s, t = p[j : j + (1 << 16)], q[j : j + (1 << 16)]
            squares = np.add.reduceat((ra[s] - rb[t]) ** 2, spaces.cuts[:-1], axis=1)
            mine = (squares <= spaces.budgets * (1 + 1e-9)).argmax(1) == block
            s, t = s[mine], t[mine]
            x, y = va[s].astype(np.float64), vb[t].astype(np.float64)
            close = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)) >= cosine
            left.append(s[close])
            right.append(t[close])
    return np.concatenate(left), np.concatenate(right)


def roots(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches by the given pairs of positions."""
    root = nodes.copy()
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        if np.array_equal(root, before):
            return root


def _node_links(vectors: DataFrame, spaces: Subspaces, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``root`` for each group's linked vectors of ``vectors`` (``node``, ``copies``, ``vector``)."""
    blocks = range(len(spaces.budgets))

    def slabs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = spaces.rotate(matrix(batch.column("vector")))
            for b in blocks:
                slab, count = np.unique(spaces.slabs(rotated, b), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slab), b)), pa.array(slab), pa.array(count)], names=["block", "slab", "n"])

    # Coordinates of unit vectors are at most 1 and slabs have a least width, so there are few.
    counts = vectors.mapInArrow(slabs_of, "block long, slab long, n long").groupBy("block", "slab").agg(F.sum("n")).collect()
    tiles = {(b, s): -(-n // TILE) for b, s, n in counts}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to all pairs of tiles that it takes part in."""
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            rotated = spaces.rotate(matrix(batch.column("vector")))
            for b in blocks:
                slab = spaces.slabs(rotated, b)
                tile = (nodes * 0x9E3779B1 >> 7) % np.array([tiles[b, s] for s in slab.tolist()])
                for s, p in set(zip(slab.tolist(), tile.tolist())):
                    some = batch.filter(pa.array((slab == s) & (tile == p)))
                    # A tile's own pairs are looked for where it meets the first tile of the next slab.
                    meets = [((s, p, s + 1, q), 0) for q in range(max(1, tiles.get((b, s + 1), 0)))]
                    meets += [((s - 1, q, s, p), 1) for q in range(tiles.get((b, s - 1), 0))]
                    meets += [((s, min(p, q), s, max(p, q)), int(p > q)) for q in range(tiles[b, s]) if q != p]
                    for key, side in meets:
                        name = pa.array([f"{b} " + " ".join(map(str, key))] * some.num_rows)
                        yield pa.RecordBatch.from_arrays([name, pa.array(np.full(some.num_rows, side, np.int32)), *some.columns], names=["meeting", "side", *some.schema.names])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        b, s, _, t, q = map(int, rows["meeting"].iloc[0].split())
        rows = rows.sort_values(["side", "node"])
        nodes, copies, side = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
        size = len(np.frombuffer(rows["vector"].iloc[0], np.float32))
        vectors = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(-1, size)
        cut = int((side == 0).sum())
        found = []
        if t == s + 1 and q == 0 and cut:
            found.append(link_tiles(vectors[:cut], None, b, spaces, cosine))
        if 0 < cut < len(rows):
            left, right = link_tiles(vectors[:cut], vectors[cut:], b, spaces, cosine)
            found.append((left, right + cut))
        left, right = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
        out = pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": roots(nodes, left, right)})
        return out[out["links"] > 0]

    dealt = vectors.mapInArrow(deal, "meeting string, side int, node long, copies long, vector binary")
    return dealt.groupBy("meeting").applyInPandas(meet, "node long, links long, root long")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of serialised float vectors of one length."""
    data = [x.as_py() for x in column]
    return np.frombuffer(b"".join(data), np.float32).reshape(len(data), -1)


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept``
    marks one row of each group. Vectors that are null, empty or zero, or hold
    nulls, NaN or infinities, link with nothing; vectors link with those of
    their own length only.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity')) and exists(embedding, x -> x != 0)")
    usable = F.coalesce(usable, F.lit(False))

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([np.asarray(x.values, dtype=np.float32).tobytes() for x in column], pa.binary())

    good = rows.where(usable).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")))  # -0.0 is 0.0
    good.select("vec_id", packed("embedding").alias("vector")).write.parquet(f"{work}/good")
    good = spark.read.parquet(f"{work}/good")
    good.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    parts = []
    for (size,) in sorted(distinct.select(F.length("vector")).distinct().collect()):
        same = distinct.where(F.length("vector") == size).select("node", "copies", "vector")
        sample = [bytes(r.vector) for r in sample_rows(same, "node", ROTATION_VECTORS).select("vector").collect()]
        spaces = find_subspaces(np.frombuffer(b"".join(sample), np.float32).reshape(len(sample), -1).astype(np.float64), cosine)
        path = f"{work}/links-{size}"
        _node_links(same, spaces, cosine).write.parquet(path)
        parts.append(spark.read.parquet(path))
    links = parts[0] if parts else spark.createDataFrame([], "node long, links long, root long")
    for part in parts[1:]:
        links = links.union(part)

    groups = components(links.select("node", "root"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = distinct.join(counted, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(ids, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = good.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return link_vectors(read(spark, source_dir, "embeddings"))
