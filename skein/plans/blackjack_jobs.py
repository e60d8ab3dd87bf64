"""Analytics over the logged blackjack decisions in ``hand_steps``.

Steps are de-duplicated by ``step_id`` (repeated deliveries are identical).
A hand (``episode_id``) is complete when its steps are numbered 0..k with no
gap or repeat and only step k is done; only complete hands feed values,
learning curves and Q-learning.  The state of a step is
(player_sum, dealer_card, usable_ace); actions are 0 stand, 1 hit, 2 double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.operators import episodes as E
from skein.operators import qlearning as Q
from skein.operators.ordering import running_totals
from skein.sources.tables import load

STATE = ["player_sum", "dealer_card", "usable_ace"]
NEXT_STATE = ["next_sum", "next_dealer", "next_ace"]
ACTIONS = (0, 1, 2)
RULE_LIMIT = 18
CURVE_EVERY = 500
Q_ALPHA = 0.1
Q_GAMMA = 1.0
Q_SWEEPS = 50
SWEEP_ALPHAS = (1e-6, 1e-5, 1e-4, 1e-3, 0.01, 0.1, 1.0)
SWEEP_GAMMAS = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
SWEEP_SPLIT_TS = "2026-06-01T00:00:00Z"


def _domain():
    return F.lit(len(ACTIONS))


def _domain_py(states):
    return [len(ACTIONS)] * len(states)


def steps(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated steps."""
    return E.dedupe(load(spark, root, "hand_steps"), "step_id")


def hand_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unknown actions, de-duplicate, write the step and hand tables.

    Returns the hand table: one row per episode with its first table and
    policy, earliest ts, number of distinct steps, return and completeness.
    """
    out = out_dir or work_dir(spark, "hand_log_ingest")
    raw = load(spark, root, "hand_steps")
    known = F.col("action").isin(*ACTIONS)
    raw.where(~F.coalesce(known, F.lit(False))).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = E.dedupe(raw.where(known), "step_id")
    clean.write.mode("overwrite").parquet(f"{out}/steps")
    hands = E.hand_summary(spark.read.parquet(f"{out}/steps")).select(
        "episode_id", "table_id", "policy", "first_ts", "steps", "hand_return", "complete")
    hands.write.mode("overwrite").parquet(f"{out}/hands")
    return spark.read.parquet(f"{out}/hands")


def complete_hands(spark: SparkSession, root: str) -> DataFrame:
    return E.hand_summary(steps(spark, root)).where("complete")


def blackjack_policy_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean return of the complete hands of each policy."""
    return (complete_hands(spark, root).groupBy("policy")
            .agg(F.count(F.lit(1)).cast("long").alias("hands"),
                 F.avg("hand_return").alias("mean_return")))


def rule_policy(spark: SparkSession, root: str) -> DataFrame:
    """The threshold rule's action for every logged state and whether the log agrees."""
    rule = F.when(F.col("player_sum") > RULE_LIMIT, 0).otherwise(1)
    return steps(spark, root).select(
        "step_id", "policy", "player_sum", rule.alias("rule_action"),
        (F.col("action") == rule).alias("agrees"))


def running_mean_reward(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean return per policy in hand order, every 500 hands.

    Hands are ordered by the ts of step 0, then episode id; positions and
    running sums come from a range-partitioned prefix sum, so a policy with
    billions of hands never lands on one task.
    """
    hands = complete_hands(spark, root).select("policy", "start_ts", "episode_id", "hand_return")
    ranked = running_totals(hands, ["policy"], ["start_ts", "episode_id"],
                            {"cum_return": F.col("hand_return")})
    i = F.col("_pos")
    return (ranked.where((i > 1) & (i % CURVE_EVERY == 0))
            .select("policy", i.cast("long").alias("i"), (i + 1).cast("long").alias("hands"),
                    (F.col("cum_return") / (i + 1)).alias("running_mean")))


def card_count(spark: SparkSession, root: str) -> DataFrame:
    """Running card count per shoe, restarting at each reshuffle."""
    return E.running_card_count(steps(spark, root))


def return_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Mean return of complete hands by the running count on their table just before they were dealt."""
    s = steps(spark, root)
    # a card without weight stands in where a step shows none, so that every hand has a first card
    shown = s.withColumn("cards", F.when(F.size("cards") > 0, F.col("cards")).otherwise(F.array(F.lit(8))))
    counts = E.running_card_count(shown).where("pos = 0").select(
        "step_id", (F.col("running_count") - E.card_weight(F.col("card"))).alias("count_before"))
    hands = E.hand_summary(s).where("complete").select("episode_id", "hand_return")
    first = s.where("step = 0").select("episode_id", "step_id")
    return (first.join(hands, "episode_id").join(counts, "step_id").groupBy("count_before")
            .agg(F.count(F.lit(1)).alias("hands"), F.avg("hand_return").alias("mean_return")))


def transitions(spark: SparkSession, root: str) -> DataFrame:
    s = steps(spark, root)
    return E.hand_transitions(E.complete_hand_steps(s, E.hand_summary(s)))


def blackjack_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each step of a complete hand with the next state of the same hand."""
    return transitions(spark, root)


def fit_q(spark: SparkSession, tr: DataFrame, state_dir: str) -> DataFrame:
    return Q.fit_sweeps(tr, [], STATE, NEXT_STATE, _domain, _domain_py, Q_ALPHA, Q_GAMMA, Q_SWEEPS, state_dir)


def blackjack_q_learning(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Q table after 50 synchronous sweeps (alpha 0.1, gamma 1) from zero.

    Each sweep is saved under ``out_dir/sweeps`` so a stopped fit resumes; the
    final table is written to ``out_dir/q``.
    """
    out = out_dir or work_dir(spark, "blackjack_q_learning")
    q = fit_q(spark, transitions(spark, root), f"{out}/sweeps")
    q = q.select(*STATE, "action", F.col("n").cast("long"), "q")
    q.write.mode("overwrite").parquet(f"{out}/q")
    return spark.read.parquet(f"{out}/q")


def count_q_learning(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Q table of card-counting players: the count, as logged, is a fourth part of the state.

    Only complete hands with a finite count on every step are learnt from.  The table is written to ``out_dir/q``.
    """
    out = out_dir or work_dir(spark, "count_q_learning")
    s = steps(spark, root)
    counted = F.bool_and(F.coalesce(F.abs("true_count") < float("inf"), F.lit(False)))
    hands = s.groupBy("episode_id").agg(counted.alias("counted")).where("counted")
    s = E.complete_hand_steps(s, E.hand_summary(s)).join(hands, "episode_id", "left_semi")
    after = Window.partitionBy("episode_id").orderBy("step")
    moves = E.hand_transitions(s).join(s.select("step_id", "true_count", F.lead("true_count").over(after).alias("next_count")), "step_id")
    state = [*STATE, "true_count"]
    q = Q.fit_sweeps(moves, [], state, [*NEXT_STATE, "next_count"], _domain, _domain_py, Q_ALPHA, 0.9, Q_SWEEPS, f"{out}/sweeps")
    q.select(*state, "action", F.col("n").cast("long"), "q").write.mode("overwrite").parquet(f"{out}/q")
    return spark.read.parquet(f"{out}/q")


def blackjack_td_targets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """TD target and residual of every transition under the fitted table."""
    out = out_dir or work_dir(spark, "blackjack_td_targets")
    tr = transitions(spark, root)
    q = fit_q(spark, tr, f"{out}/sweeps")
    return Q.td_targets(tr, q, [], STATE, NEXT_STATE, _domain, Q_GAMMA).select(
        "step_id", "target", "residual")


def greedy_policy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Best action per state of the fitted table; missing actions count as 0."""
    out = out_dir or work_dir(spark, "greedy_policy")
    q = fit_q(spark, transitions(spark, root), f"{out}/sweeps")
    cands = q.select(*STATE).distinct().withColumn("action", F.explode(F.array(*[F.lit(a) for a in ACTIONS])))
    return Q.greedy(cands, q, [], STATE).select(*STATE, F.col("action").cast("int"), "q")


def greedy_policy_value(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What the greedy policy of the hands before June 2026 would earn per hand, judged from later random play.

    A random player takes each action with the same chance, so the later hands that happen to follow the
    policy throughout tell its value once each is weighted by how unlikely it was.
    """
    out = out_dir or work_dir(spark, "greedy_policy_value")
    s = steps(spark, root)
    hands = E.hand_summary(s).where("complete")
    cut = F.lit(SWEEP_SPLIT_TS).cast("timestamp")
    q = fit_q(spark, E.hand_transitions(s.join(hands.where(F.col("start_ts") < cut), "episode_id", "left_semi")), f"{out}/sweeps")
    candidates = q.select(*STATE).distinct().withColumn("action", F.explode(F.array(*[F.lit(a) for a in ACTIONS])))
    best = Q.greedy(candidates, q, [], STATE).select(*STATE, F.col("action").alias("best"))
    judged = hands.where((F.col("start_ts") >= cut) & (F.col("policy") == "random")).select("episode_id", "hand_return")
    played = (s.select("episode_id", *STATE, "action").join(judged, "episode_id").join(best, STATE, "left")
              .groupBy("episode_id").agg(F.first("hand_return").alias("hand_return"), F.count("*").alias("steps"),
                                         F.bool_and(F.col("action") == F.coalesce("best", F.lit(ACTIONS[0]))).alias("matches")))
    weight = F.when(F.col("matches"), F.pow(F.lit(float(len(ACTIONS))), F.col("steps")))
    return played.agg(F.count("*").alias("hands"), F.count_if("matches").alias("matched"),
                      (F.sum(weight * F.col("hand_return")) / F.sum(weight)).alias("value"), F.avg("hand_return").alias("logged_value"))


def param_sweep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Grid of (gamma, alpha): fit on hands started before June 2026, score on the rest.

    Every grid point is fitted in the same sweeps, keyed by its setting; the
    42-point grid is attached with ``explode`` of a literal array, so no join
    is involved.  The score is the mean absolute held-out TD residual; the best
    alpha is chosen within each gamma, smaller alpha on ties.
    """
    out = out_dir or work_dir(spark, "param_sweep")
    s = steps(spark, root)
    hands = E.hand_summary(s)
    tr = E.hand_transitions(E.complete_hand_steps(s, hands))
    start = hands.where("complete").select("episode_id", "start_ts")
    tr = tr.join(start, "episode_id")
    cut = F.lit(SWEEP_SPLIT_TS).cast("timestamp")
    train = tr.where(F.col("start_ts") < cut)
    held = tr.where(F.col("start_ts") >= cut)
    grid = F.array(*[F.struct(F.lit(g).alias("gamma"), F.lit(a).alias("alpha"))
                     for g in SWEEP_GAMMAS for a in SWEEP_ALPHAS])
    train_g = train.withColumn("cfg", F.explode(grid)).select(
        "*", F.col("cfg.gamma").alias("gamma"), F.col("cfg.alpha").alias("alpha")).drop("cfg")
    q = Q.fit_sweeps(train_g, ["gamma", "alpha"], STATE, NEXT_STATE, _domain, _domain_py,
                     "alpha", "gamma", Q_SWEEPS, f"{out}/sweeps")
    held_g = held.withColumn("cfg", F.explode(grid)).select(
        "*", F.col("cfg.gamma").alias("gamma"), F.col("cfg.alpha").alias("alpha")).drop("cfg")
    v = Q.state_values(q, ["gamma", "alpha"], STATE, _domain)
    vv = v.select("gamma", "alpha", *[F.col(a).alias(b) for a, b in zip(STATE, NEXT_STATE)], F.col("v").alias("_v"))
    scored = (held_g.join(vv, ["gamma", "alpha", *NEXT_STATE], "left")
              .join(q.select("gamma", "alpha", *STATE, "action", F.col("q").alias("_q")),
                    ["gamma", "alpha", *STATE, "action"], "left"))
    boot = F.when(F.col("done"), F.lit(0.0)).otherwise(F.coalesce(F.col("_v"), F.lit(0.0)))
    resid = F.col("reward") + F.col("gamma") * boot - F.coalesce(F.col("_q"), F.lit(0.0))
    scores = scored.groupBy("gamma", "alpha").agg(F.avg(F.abs(resid)).alias("score"))
    # Every grid point appears, even when no held-out transition exists.
    points = spark.range(1).select(F.explode(grid).alias("cfg")).select(
        F.col("cfg.gamma").alias("gamma"), F.col("cfg.alpha").alias("alpha"))
    scores = points.join(scores, ["gamma", "alpha"], "left")
    w = Window.partitionBy("gamma").orderBy(F.col("score").asc_nulls_last(), F.col("alpha"))
    return scores.withColumn("best", F.row_number().over(w) == 1).select("gamma", "alpha", "score", "best")
