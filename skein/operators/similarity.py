"""Joins of vector tables on cosine distance.

Rows whose vectors point the same way (copies and positive multiples) are looked up once, as one
direction.  Directions meet through the buckets of a ``CandidateIndex``, where they are compared in
a rounded form that takes few bytes: whole numbers from -127 to 127, or a few hundred signs if the
vectors are long.  The rows of the pairs that may be near join last, and every pair of rows is then
tested with the exact distance.

A direction that very many rows share is dealt into chunks, and each chunk of one table meets each
chunk of the other in a task of its own.  The work behind the index is in proportion to the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.context import materialize, ship_package, work_dir
from skein.functions import vectors as V
from skein.operators.buckets import bits_for, in_buckets, record
from skein.operators.lsh import CandidateIndex, RandomHyperplaneLSHModel

WORDS = 4                   # 64-bit words that a direction takes at most
SCALE = 127                 # of rounded unit vectors
BUCKET_ROWS = 1000          # directions that one is compared with in each table
BLOCK = 1000                # directions of a bucket that are compared with as many others at a time
CHUNK = 2000                # rows of one direction that a task takes from each table
DIGITS = 12                 # decimal places to which unit vectors are compared


def most_differing(planes: int, angle: float, miss: float = 1e-12) -> int:
    """The number of differing signs that vectors ``angle`` apart exceed with probability ``miss`` at most."""
    share = angle / math.pi

    def bound(k):           # Chernoff's, for k or more of ``planes`` signs
        part = k / planes
        return planes * (part * math.log(part / share) + (1 - part) * math.log((1 - part) / (1 - share)))

    return next((k - 1 for k in range(int(planes * share) + 1, planes) if bound(k) >= -math.log(miss)), planes)


def _rounded(dim: int, threshold: float, miss: float):
    """How directions travel: the kind of record, its encoder and decoder, and the least product of near ones."""
    if dim <= 8 * WORDS:
        off = math.sqrt(dim) / 2 / SCALE            # most that rounding moves a unit vector
        return record("i1", dim), lambda x: np.rint(x * SCALE).astype(np.int8), \
            lambda x: x.astype(np.float32), (1 - threshold - off * (2 + off)) * SCALE ** 2
    planes = np.random.default_rng(2).standard_normal((dim, 64 * WORDS))
    return record("u1", 8 * WORDS), lambda x: np.packbits(x @ planes > 0, axis=1), \
        lambda x: np.unpackbits(x, axis=1).astype(np.float32) * 2 - 1, \
        64 * WORDS - 2 * most_differing(64 * WORDS, math.acos(1 - threshold), miss)


def _meeting(directions: DataFrame, rows: int, dim: int, threshold: float, miss: float, two_sided: bool) -> DataFrame:
    """Pairs (name_a, name_b) of ``directions`` (name, mark, vector) that may be nearer than ``threshold``.

    With ``two_sided``, a is marked 0 and b 1; otherwise each pair of different names comes in one order.
    """
    index = CandidateIndex.for_threshold(dim, threshold, bits_for(directions, rows, BUCKET_ROWS), miss)
    kind, encode, decode, least = _rounded(dim, threshold, miss)

    def near(buckets) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        for bucket in buckets:
            x, name, side = decode(bucket["vector"]), bucket["name"], bucket["mark"]
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if two_sided else left
            for i in range(0, len(left), BLOCK):
                for j in range(0 if two_sided else i, len(right), BLOCK):
                    a, b = left[i:i + BLOCK], right[j:j + BLOCK]
                    at = np.flatnonzero(x[a] @ x[b].T >= least)
                    found.append(np.column_stack([name[a[at // len(b)]], name[b[at % len(b)]]]))
        pairs = np.concatenate(found)
        if not two_sided:
            pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)
        pairs = np.unique(pairs, axis=0)
        return pa.table({"name_a": pairs[:, 0], "name_b": pairs[:, 1]})

    return in_buckets(directions, index, rows, kind, encode, near, "name_a long, name_b long").distinct()


def _unit() -> Column:
    return F.transform("v", lambda x: F.round(x / F.col("norm"), DIGITS) + F.lit(0.0))          # no negative zeros


def _directed(table: DataFrame, model: RandomHyperplaneLSHModel, id_col: str, vec_col: str) -> DataFrame:
    """(id, v, norm, hashes, name, chunks, chunk) for every row but zero vectors, which are 1 apart from all others.

    ``name`` is a hash of the row's direction.
    """
    rows = table.select(F.col(id_col).alias("id"), V.as_array(table, vec_col).alias("v")).withColumn("norm", V.norm("v", model.dim)).where("norm > 0")
    rows = rows.select("*", model.hash_column("v").alias("hashes"), F.xxhash64(_unit()).alias("name"))
    crowds = rows.groupBy("name").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")).where("chunks > 1")
    return rows.join(crowds, "name", "left").select(
        "id", "v", "norm", "hashes", "name", F.coalesce("chunks", F.lit(1)).alias("chunks")).withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))


def similar_pairs(left: DataFrame, right: DataFrame, model: RandomHyperplaneLSHModel, threshold: float,
                  id_col: str, vec_col: str, dist_col: str = "distCol", miss: float = 1e-12) -> DataFrame:
    """(id_a, id_b, distance, agree) for every row of ``left`` and row of ``right`` less than ``threshold`` apart.

    ``agree`` tells whether the two share a bucket of ``model`` in at least one table.  ``threshold`` is at
    most 1, so zero vectors pair with nothing.  Vectors must have the model's dimension; equal vectors
    under several ids each count.  The chance to miss a pair is at most twice ``miss``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(left.sparkSession)
    dim = model.dim
    path = work_dir(left.sparkSession, "similarity")
    sides = [materialize(_directed(left, model, id_col, vec_col), f"{path}/a")]
    sides.append(sides[0] if right is left else materialize(_directed(right, model, id_col, vec_col), f"{path}/b"))
    # Directions with one name are few or none, and each is looked up under it.
    found = [s.select("name", "chunks", _unit().alias("vector")).dropDuplicates(["name", "vector"]) for s in sides]
    same = right is left
    marked = found[0].withColumn("mark", F.lit(0))
    if not same:
        marked = marked.union(found[1].withColumn("mark", F.lit(1)))
    marked = materialize(marked, f"{path}/directions")
    met = _meeting(marked, marked.count(), dim, threshold, miss, not same)
    if same:
        met = met.union(met.select("name_b", "name_a")).union(marked.select("name", "name").distinct())
    met = materialize(met, f"{path}/met")
    for n, mark in ("a", 0), ("b", 0 if same else 1):
        crowds = marked.where((F.col("mark") == mark) & (F.col("chunks") > 1)).select(F.col("name").alias(f"name_{n}"), "chunks").distinct()
        met = met.join(crowds, f"name_{n}", "left").select(
            "*", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)).alias(f"chunk_{n}")).drop("chunks")
    a, b = (s.select(*[F.col(c).alias(f"{c}_{n}") for c in ("name", "chunk", "id", "v", "norm", "hashes")]) for s, n in zip(sides, "ab"))
    distance = V.cosine_distance_from(V.dot("v_a", "v_b", dim), F.col("norm_a"), F.col("norm_b"))
    return (met.join(a, ["name_a", "chunk_a"]).join(b, ["name_b", "chunk_b"])
            .select("id_a", "id_b", distance.alias(dist_col), V.any_table_agrees("hashes_a", "hashes_b", len(model.planes)).alias("agree"))
            .where(F.col(dist_col) < threshold))


def similarity_join(left: DataFrame, right: DataFrame, model: RandomHyperplaneLSHModel, threshold: float,
                    id_col: str, vec_col: str, dist_col: str = "distCol") -> DataFrame:
    """Approximate similarity join: the rows of ``similar_pairs`` that share a bucket of ``model``."""
    return similar_pairs(left, right, model, threshold, id_col, vec_col, dist_col).where("agree").drop("agree")
