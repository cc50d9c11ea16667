"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A rotation is three rounds of random signs and a Hadamard transform; the hash of a
vector is the axis (with its sign) nearest to the rotated vector. Each vector also
visits the bucket of its second-nearest axis. Vectors that share a bucket are
compared in double precision, block by block: small buckets share a task, a large one
is split over many, and pairs are counted where they are found, not written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.components import components
from veil.session import ensure_checkpoint_dir

BLOCK = 1024


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) after three rounds of random signs and a Hadamard transform."""
    signs = np.random.default_rng(seed)
    for _ in range(3):
        x = x * signs.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
            half *= 2
    return x


def buckets(vectors: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """The buckets each row visits: rows x tables x probes**hashes."""
    wide = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), wide))
    x[:, : vectors.shape[1]] = vectors
    out = []
    for table in range(tables):
        axes = []
        for k in range(hashes):
            y = rotate(x, table * hashes + k)
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, : min(probes, wide)]
            axes.append(near * 2 + (np.take_along_axis(y, near, 1) > 0))
        codes = [sum(a[:, i] * (2 * wide) ** k for k, (a, i) in enumerate(zip(axes, pick))) for pick in product(range(axes[0].shape[1]), repeat=hashes)]
        out.append(np.stack(codes, 1))
    return np.stack(out, 1).astype(np.int64)


def _compared(keys: tuple, rows: pd.DataFrame, tables: int, threshold: float) -> pd.DataFrame:
    """Links among the rows of one block, or between two blocks, of one bucket.

    ``n`` counts linked vectors, each pair only in the first bucket that both visit;
    ``root`` is an id that the row reaches through links of these rows.
    """
    _, _, table, bucket, i, j = keys
    x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    seen = np.stack(rows["seen"].to_numpy()).reshape(len(rows), tables, -1)
    ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    norm = np.linalg.norm(x, axis=1)
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    near = (x[left] @ x[right].T) / np.outer(norm[left], norm[right]) >= threshold
    p, q = np.nonzero(np.triu(near, 1) if i == j else near)
    p, q = left[p], right[q]
    n, root = np.zeros(len(rows)), np.arange(len(rows))
    for at in range(0, len(p), 1 << 18):
        a, b = p[at : at + (1 << 18)], q[at : at + (1 << 18)]
        first = np.ones(len(a), dtype=bool)
        for t in range(table + 1):
            for code in seen[a, t].T:
                shared = (seen[b, t] == code[:, None]).any(1)
                first &= ~(shared & (code < bucket)) if t == table else ~shared
        n += np.bincount(a[first], copies[b[first]], len(rows)) + np.bincount(b[first], copies[a[first]], len(rows))
    before = None
    while before is None or (before != root).any():
        before = root.copy()
        np.minimum.at(root, p, before[q])
        np.minimum.at(root, q, before[p])
        root = root[root]
    out = pd.DataFrame({"id": ids, "root": ids[root], "n": n.astype(np.int64)})
    return out[(out["n"] > 0) | (out["id"] != out["root"])]


def near_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 6, probes: int = 2) -> DataFrame:
    """Link vectors of equal, known label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are left out.
    Returns one row per ``vec_id`` with ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is that id).
    A vector that is null, zero or holds a null or non-finite component, or whose label
    is null, links with nothing; vectors of different length are not compared. Of
    several rows with one id the smallest usable one counts; rows without an id are one row.

    Two vectors at a cosine of 0.98 miss each other in one table in about 1 of 40 cases,
    so six tables miss less than 1 pair in 10^9. The number of hashes that make up a
    bucket grows with the logarithm of the number of vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.expr(
        "vec_id is not null and label is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    rows = (
        vectors.select("vec_id", F.struct((~F.coalesce(usable, F.lit(False))).alias("odd"), "label", "embedding").alias("v"))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"))
        .select("vec_id", "v.*")
    )
    alike = rows.where("not odd").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    n, wide = alike.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(1, math.ceil(math.log(max(n, 1) / (4 * BLOCK)) / math.log(2 * max(wide or 2, 2))))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                part = part.assign(size=size)
                part["seen"] = list(buckets(np.stack(part["embedding"].to_numpy()).astype(np.float64), tables, hashes, probes).reshape(len(part), -1))
                yield part

    seen = alike.mapInPandas(visit, "label int, embedding array<float>, id long, copies long, size int, seen array<long>")
    visits = seen.select("*", F.posexplode("seen").alias("at", "bucket")).withColumn("table", F.expr(f"cast(at div {probes**hashes} as int)")).drop("at")
    place = ["label", "size", "table", "bucket"]
    crowd = visits.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m")).where("m > 1").drop("m")
    blocks = (
        visits.join(crowd, place)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    bins = n * tables * probes**hashes // (4 * BLOCK) + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_compared(keys, part, tables, threshold) for keys, part in rows.groupby([*place, "i", "j"])])

    packed = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(*place), F.lit(bins))).otherwise(F.xxhash64(*place, "i", "j"))
    found = blocks.withColumn("bin", packed).groupBy("bin").applyInPandas(compare, "id long, root long, n long").checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF("id", "component")
    classes = alike.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    own = rows.where("not odd").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("odd").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return own.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
