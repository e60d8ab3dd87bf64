"""Offline tabular Q-learning on transition tables.

Synchronous sweeps (``fit_sweeps``): every logged (state, action) pair moves by
``alpha`` toward the mean one-step target of its transitions, all pairs using
the previous sweep's table.  The transitions are first reduced to

* ``pairs``: per (group, s, a) the transition count and reward sum, and
* ``edges``: per (group, s, a, s') the count of non-terminal transitions,

so the work per sweep is proportional to the number of distinct pairs and
edges, not to the log.  ``group`` columns keep independent tables apart (one
per learner, or one per hyper-parameter setting).

Two execution paths share that reduction.  A group whose pairs and edges fit a
checked size runs several sweeps inside one task (a cogrouped NumPy kernel);
a larger group runs each sweep as distributed operators - one aggregate for
state values, one join of the edges with those values and one join back to
the table.  Progress is written under a state folder after every chunk of
sweeps, which cuts the lineage and lets a stopped fit resume.

The state value of s' is the maximum over its whole action domain, where
actions missing from the table count as 0; terminal transitions do not
bootstrap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import list_dir, materialize, ship_package, spread
from skein.functions.draws import uniform


def _eq(left: str, right: str, cols: Sequence[str], next_cols: Sequence[str]) -> Column:
    cond = None
    for c, n in zip(cols, next_cols):
        e = F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def reduce_transitions(tr: DataFrame, group: Sequence[str], state: Sequence[str],
                       next_state: Sequence[str], action: str = "action") -> tuple[DataFrame, DataFrame]:
    """(pairs, edges) sufficient for synchronous sweeps."""
    pairs = tr.groupBy(*group, *state, action).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reward").alias("sr"))
    edges = (tr.where(~F.col("done"))
             .groupBy(*group, *state, action, *next_state)
             .agg(F.count(F.lit(1)).alias("c")))
    return pairs, edges


def state_values(q: DataFrame, group: Sequence[str], state: Sequence[str],
                 domain_size: Callable[[], Column], action: str = "action") -> DataFrame:
    """max over the action domain of Q(s, .), with unseen actions counting as 0."""
    v = q.groupBy(*group, *state).agg(F.max("q").alias("mq"), F.count(F.lit(1)).alias("na"))
    return v.select(*group, *state,
                    F.when(F.col("na") < domain_size(), F.greatest(F.col("mq"), F.lit(0.0)))
                    .otherwise(F.col("mq")).alias("v"))


def _sweep(q: DataFrame, edges: DataFrame, group, state, next_state, domain_size,
           alpha: Column, gamma: Column, action: str) -> DataFrame:
    v = state_values(q, group, state, domain_size, action)
    e = edges.alias("e")
    vv = v.alias("v")
    cond = _eq("e", "v", state, next_state)
    for g in group:
        cond = cond & (F.col(f"e.{g}").eqNullSafe(F.col(f"v.{g}")))
    boot = (e.join(vv, cond, "left")
            .select(*[F.col(f"e.{g}").alias(g) for g in group],
                    *[F.col(f"e.{s}").alias(s) for s in state], F.col(f"e.{action}").alias(action),
                    (F.col("e.c") * F.coalesce(F.col("v.v"), F.lit(0.0))).alias("cv"))
            .groupBy(*group, *state, action).agg(F.sum("cv").alias("sv")))
    keys = [*group, *state, action]
    j = q.join(boot, keys, "left")
    target = (F.col("sr") + gamma * F.coalesce(F.col("sv"), F.lit(0.0))) / F.col("n")
    return j.select(*keys, "n", "sr", (F.col("q") + alpha * (target - F.col("q"))).alias("q"))


def _sweep_kernel(pairs: "pd.DataFrame", edges: "pd.DataFrame", state: Sequence[str],
                  next_state: Sequence[str], action: str, domain_py, alpha: float,
                  gamma: float, sweeps: int) -> "np.ndarray":
    """``sweeps`` synchronous sweeps over one group's pairs and edges (NumPy arrays)."""
    import numpy as np
    import pandas as pd

    q = pairs["q"].to_numpy(dtype=float).copy()
    if len(pairs) == 0:
        return q
    n = pairs["n"].to_numpy(dtype=float)
    sr = pairs["sr"].to_numpy(dtype=float)
    states = pd.MultiIndex.from_frame(pairs[list(state)])
    s_codes, s_uniques = pd.factorize(states)
    n_states = len(s_uniques)
    dom = np.asarray(domain_py(pd.DataFrame(list(s_uniques), columns=list(state))), dtype=float)
    pair_idx = pd.MultiIndex.from_frame(pairs[[*state, action]])
    if len(edges):
        src = pair_idx.get_indexer(pd.MultiIndex.from_frame(edges[[*state, action]]))
        nxt = pd.MultiIndex.from_frame(edges[list(next_state)].set_axis(list(state), axis=1))
        dst = pd.Index(s_uniques).get_indexer(nxt)
        cnt = edges["c"].to_numpy(dtype=float)
    else:
        src = dst = np.zeros(0, dtype=int)
        cnt = np.zeros(0)
    per_state = np.bincount(s_codes, minlength=n_states)
    for _ in range(sweeps):
        mq = np.full(n_states, -np.inf)
        np.maximum.at(mq, s_codes, q)
        v = np.where(per_state < dom, np.maximum(mq, 0.0), mq)
        vd = np.where(dst >= 0, v[np.maximum(dst, 0)], 0.0)
        sv = np.zeros(len(q))
        np.add.at(sv, src, cnt * vd)
        q = q + alpha * ((sr + gamma * sv) / n - q)
    return q


def _local_chunk(q: DataFrame, edges: DataFrame, group, state, next_state, action,
                 domain_py, alpha, gamma, sweeps: int) -> DataFrame:
    """Runs ``sweeps`` sweeps per group inside one task per group (cogrouped Arrow batches)."""
    schema = q.schema
    cols = q.columns

    def run(key, pdf, edf):
        import pandas as pd
        a = float(pdf[alpha].iloc[0]) if isinstance(alpha, str) else float(alpha)
        g = float(pdf[gamma].iloc[0]) if isinstance(gamma, str) else float(gamma)
        out = pdf.copy()
        out["q"] = _sweep_kernel(pdf, edf, state, next_state, action, domain_py, a, g, sweeps)
        return out[cols]

    if group:
        return (spread(q, *group).groupBy(*group)
                .cogroup(spread(edges, *group).groupBy(*group)).applyInPandas(run, schema))
    # One group: a constant key keeps the cogroup well-defined.
    qk = q.withColumn("_g", F.lit(0))
    ek = edges.withColumn("_g", F.lit(0))

    def run0(key, pdf, edf):
        return run(key, pdf.drop(columns=["_g"]), edf.drop(columns=["_g"]))

    return qk.groupBy("_g").cogroup(ek.groupBy("_g")).applyInPandas(run0, schema)


def fit_sweeps(transitions: DataFrame, group: Sequence[str], state: Sequence[str],
               next_state: Sequence[str], domain_size: Callable[[], Column], domain_py,
               alpha: str | float, gamma: str | float, sweeps: int, state_dir: str,
               action: str = "action", chunk: int = 25,
               local_limit: int = 2_000_000) -> DataFrame:
    """Q table after ``sweeps`` synchronous sweeps from zero: (group, state, action, n, q).

    ``alpha`` and ``gamma`` are numbers or names of ``group`` columns, so one
    call can fit many hyper-parameter settings side by side.

    Groups whose reduced problem (pairs plus edges) holds at most
    ``local_limit`` rows - checked with an aggregate first - run ``chunk``
    sweeps per Spark job, each group inside one task.  Larger groups run
    every sweep as distributed joins and aggregates.  Progress is written
    under ``state_dir`` after every chunk (or sweep), and rerunning with the
    same folder resumes after the last completed one, as long as the reduced
    transitions and the parameters are the same; otherwise it starts afresh.
    """
    spark: SparkSession = transitions.sparkSession
    ship_package(spark)
    group = list(group)
    pairs, edges = reduce_transitions(transitions, group, state, next_state, action)
    inputs = f"{state_dir}/input-{uuid.uuid4().hex}"
    pairs = materialize(pairs.withColumn("q", F.lit(0.0)), f"{inputs}/pairs")
    edges = materialize(edges, f"{inputs}/edges")
    seen = [tuple(t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns) % (1 << 40))).first()) for t in (pairs, edges)]
    state_dir = f"{state_dir}/{hashlib.sha256(repr((seen, alpha, gamma)).encode()).hexdigest()[:16]}"

    if group:
        sizes = (pairs.groupBy(*group).count().unionByName(edges.groupBy(*group).count())
                 .groupBy(*group).agg(F.sum("count").alias("rows")))
        big = sizes.where(F.col("rows") > local_limit).select(*group)
        n_big = big.count()
    else:
        n_big = 1 if pairs.count() + edges.count() > local_limit else 0
        big = None

    parts = []
    if not group or n_big == 0:
        small_q, small_e = (pairs, edges) if n_big == 0 else (None, None)
    else:
        big = materialize(big, f"{state_dir}/big_groups")
        small_q = pairs.join(big, group, "left_anti")
        small_e = edges.join(big, group, "left_anti")
    if small_q is not None:
        parts.append(_resume_loop(
            spark, small_q, f"{state_dir}/local", sweeps, chunk,
            lambda q, m: _local_chunk(q, small_e, group, state, next_state, action,
                                      domain_py, alpha, gamma, m)))
    if n_big:
        big_q = pairs if not group else pairs.join(big, group, "left_semi")
        big_e = edges if not group else edges.join(big, group, "left_semi")
        a = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
        g = F.col(gamma) if isinstance(gamma, str) else F.lit(float(gamma))
        parts.append(_resume_loop(
            spark, big_q, f"{state_dir}/distributed", sweeps, 1,
            lambda q, m: _sweep(q, big_e, group, state, next_state, domain_size, a, g, action)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("sr")


def _resume_loop(spark: SparkSession, q0: DataFrame, folder: str, sweeps: int, chunk: int, step) -> DataFrame:
    done = [int(m.group(1)) for name in list_dir(spark, folder)
            if (m := re.fullmatch(r"sweep=(\d+)", name)) and _complete(spark, f"{folder}/{name}")]
    k = max(done) if done else 0
    q = spark.read.parquet(f"{folder}/sweep={k:04d}") if k else q0
    while k < sweeps:
        m = min(chunk, sweeps - k)
        q = materialize(step(q, m), f"{folder}/sweep={k + m:04d}")
        k += m
    return q


def _complete(spark: SparkSession, path: str) -> bool:
    return "_SUCCESS" in list_dir(spark, path)


def td_targets(tr: DataFrame, q: DataFrame, group: Sequence[str], state: Sequence[str],
               next_state: Sequence[str], domain_size: Callable[[], Column], gamma: float,
               reward_scale: float = 1.0, action: str = "action") -> DataFrame:
    """Adds ``target = reward/scale + gamma * V(s')`` (no bootstrap when done) and
    ``residual = target - Q(s, a)``; unseen pairs count as 0."""
    v = state_values(q, group, state, domain_size, action)
    t = tr.alias("t")
    vv = v.alias("v")
    cond = _eq("t", "v", state, next_state)
    for gcol in group:
        cond = cond & F.col(f"t.{gcol}").eqNullSafe(F.col(f"v.{gcol}"))
    with_v = t.join(vv, cond, "left").select("t.*", F.col("v.v").alias("_v"))
    qq = q.select(*group, *state, action, F.col("q").alias("_q"))
    with_q = with_v.join(qq, [*group, *state, action], "left")
    boot = F.when(F.col("done"), F.lit(0.0)).otherwise(F.coalesce(F.col("_v"), F.lit(0.0)))
    target = F.col("reward") / F.lit(float(reward_scale)) + F.lit(float(gamma)) * boot
    return (with_q.withColumn("target", target)
            .withColumn("residual", F.col("target") - F.coalesce(F.col("_q"), F.lit(0.0)))
            .drop("_v", "_q"))


TIE = 1e-9      # values this close to a state's largest tie with it: sums in another order differ by less


def greedy(candidates: DataFrame, q: DataFrame, group: Sequence[str], state: Sequence[str],
           action: str = "action") -> DataFrame:
    """Best action per state among ``candidates`` (group, state, action); missing q is 0;
    values within ``TIE`` of the largest tie, and the lowest action wins."""
    keys = [*group, *state]
    scored = candidates.join(q.select(*keys, action, "q"), [*keys, action], "left") \
        .withColumn("q", F.coalesce(F.col("q"), F.lit(0.0)))
    scored = scored.withColumn("_best", F.max("q").over(Window.partitionBy(*keys)))
    w = Window.partitionBy(*keys).orderBy(F.col("q") < F.col("_best") - TIE, F.col(action))
    return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_best")


def explore(chosen: DataFrame, legal: Column, keys: Sequence[str], epsilon: float, seed: int = 0,
            action: str = "action") -> DataFrame:
    """Replace the action by a random one of ``legal`` with probability ``epsilon``, and wherever it is null.

    ``explored`` tells which rows were.  Draws depend on ``keys`` and ``seed`` only.
    """
    key = F.xxhash64(*keys)
    explored = F.col(action).isNull() | (uniform(key, seed) < epsilon)
    pick = F.get(legal, F.floor(uniform(key, seed, 1) * F.size(legal)).cast("int"))
    return chosen.withColumn("explored", explored).withColumn(action, F.when(F.col("explored"), pick).otherwise(F.col(action)))
