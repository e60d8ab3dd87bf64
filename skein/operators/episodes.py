"""Operators over logged episodes: de-duplication, complete hands and games,
per-actor transitions, card counting and search-tree roll-ups.

Logs arrive with repeated deliveries (identical rows under the same id) and
late rows; every operator here is insensitive to row order and repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``; repeated deliveries are identical, so any copy will do."""
    return df.dropDuplicates([key])


# ---------------------------------------------------------------------------
# Blackjack hands
# ---------------------------------------------------------------------------

def hand_summary(steps: DataFrame) -> DataFrame:
    """One row per ``episode_id`` of de-duplicated steps.

    A hand is complete when its step numbers are exactly 0..k with no gap or
    repeat and only step k is done.  Columns: ``table_id`` and ``policy`` of the
    lowest step, ``first_ts`` (earliest ts), ``start_ts`` (ts of the lowest step),
    ``steps``, ``hand_return`` (sum of rewards) and ``complete``.
    Two partial aggregations (by hand and step number, then by hand) keep
    every shuffle map-side combined.
    """
    by_step = steps.groupBy("episode_id", "step").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.col("done").cast("int")).alias("dones"),
        F.sum("reward").alias("reward"),
        F.min("ts").alias("min_ts"),
        F.min_by(F.struct("table_id", "policy", "ts"), "step_id").alias("first"),
    )
    lowest = F.struct(F.col("step"))
    hands = by_step.groupBy("episode_id").agg(
        F.sum("c").cast("int").alias("steps"),
        F.count(F.lit(1)).alias("distinct_steps"),
        F.max("c").alias("max_c"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
        F.sum("dones").alias("dones"),
        F.max_by("dones", "step").alias("last_dones"),
        F.sum("reward").alias("hand_return"),
        F.min("min_ts").alias("first_ts"),
        F.min_by("first", lowest).alias("first"),
    )
    complete = ((F.col("min_step") == 0) & (F.col("max_step") == F.col("distinct_steps") - 1)
                & (F.col("max_c") == 1) & (F.col("dones") == 1) & (F.col("last_dones") == 1))
    return hands.select(
        "episode_id",
        F.col("first.table_id").alias("table_id"),
        F.col("first.policy").alias("policy"),
        "first_ts",
        F.col("first.ts").alias("start_ts"),
        "steps",
        "hand_return",
        complete.alias("complete"),
    )


def complete_hand_steps(steps: DataFrame, hands: DataFrame) -> DataFrame:
    """Steps belonging to complete hands."""
    return steps.join(hands.where("complete").select("episode_id"), "episode_id", "left_semi")


def hand_transitions(steps: DataFrame) -> DataFrame:
    """Each step with the next step of its hand; the last step has a null next state."""
    w = Window.partitionBy("episode_id").orderBy("step")
    return steps.select(
        "step_id", "episode_id", "policy", "ts", "player_sum", "dealer_card", "usable_ace",
        "action", "reward", "done",
        F.lead("player_sum").over(w).alias("next_sum"),
        F.lead("dealer_card").over(w).alias("next_dealer"),
        F.lead("usable_ace").over(w).alias("next_ace"),
    ).withColumns({
        "next_sum": F.when(~F.col("done"), F.col("next_sum")),
        "next_dealer": F.when(~F.col("done"), F.col("next_dealer")),
        "next_ace": F.when(~F.col("done"), F.col("next_ace")),
    })


# Card-counting weights of the counting policy: card value -> weight
# (ace is 1, ten-valued cards are 10).
CARD_WEIGHTS = {1: -1.0, 2: 0.5, 3: 1.0, 4: 1.0, 5: 1.5, 6: 1.0, 7: 0.5, 8: 0.0, 9: -0.5, 10: -1.0}


def card_weight(card: Column) -> Column:
    lookup = F.create_map(*[x for k, v in CARD_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return lookup[card]


def running_card_count(steps: DataFrame) -> DataFrame:
    """Running count per shoe over every shown card, restarting at each reshuffle.

    Cards are ordered by (ts, step_id) and then position within the step.  The
    count restarts before the first card of a step whose ``reshuffled`` is true.
    Both running sums (of weights, and of reset marks, which numbers the
    segments) come from range-partitioned prefix sums, so a shoe of any size is
    spread over many tasks; the sum just before each reset is the base that
    its segment subtracts.  Weights are multiples of 0.5, so the differences
    are exact.
    """
    from skein.operators.ordering import running_totals

    cards = steps.select("table_id", "step_id", "ts", "reshuffled",
                         F.posexplode("cards").alias("pos", "card"))
    cards = cards.withColumn("w", card_weight(F.col("card"))).withColumn(
        "reset", F.when((F.col("pos") == 0) & F.col("reshuffled"), 1).otherwise(0))
    rt = running_totals(cards, ["table_id"], ["ts", "step_id", "pos"],
                        {"cum": F.col("w"), "segment": F.col("reset")})
    bases = (rt.where(F.col("reset") == 1)
             .select("table_id", "segment", (F.col("cum") - F.col("w")).alias("base")))
    return rt.join(bases, ["table_id", "segment"], "left").select(
        "table_id", "step_id", F.col("pos").cast("int").alias("pos"), F.col("card").cast("int").alias("card"),
        (F.col("cum") - F.coalesce(F.col("base"), F.lit(0.0))).alias("running_count"))


# ---------------------------------------------------------------------------
# Two-player board games
# ---------------------------------------------------------------------------

ILLEGAL = -10.0


def game_results(moves: DataFrame) -> DataFrame:
    """One row per game of de-duplicated moves.

    ``finished`` when the highest-ply move is done; ``final_reward`` and
    ``final_turn`` of that move; ``outcome`` in X's view, where an illegal
    final move counts as a loss for its mover; ``side`` (learner_side of the
    lowest ply); ``checkpoint`` (largest non-null); ``learner_id`` of the
    lowest ply; ``board_size``.
    """
    g = moves.groupBy("game_id").agg(
        F.max_by(F.struct("done", "reward", "turn"), "ply").alias("fin"),
        F.min_by(F.struct("learner_side", "learner_id", "board_size"), "ply").alias("first"),
        F.max("checkpoint").alias("checkpoint"),
    )
    outcome = F.when(F.col("fin.reward") == ILLEGAL, -F.col("fin.turn").cast("double")) \
        .otherwise(F.col("fin.reward"))
    return g.select(
        "game_id",
        F.col("fin.done").alias("finished"),
        F.col("fin.reward").alias("final_reward"),
        F.col("fin.turn").alias("final_turn"),
        outcome.alias("outcome"),
        F.col("first.learner_side").alias("side"),
        F.col("first.learner_id").alias("learner_id"),
        F.col("first.board_size").alias("board_size"),
        "checkpoint",
    )


def win_rates(games: DataFrame) -> DataFrame:
    """Per (learner, side, checkpoint): games, wins, win fraction, mean signed outcome."""
    signed = F.col("outcome") * F.col("side")
    return (games.where("finished")
            .select("learner_id", F.col("side").alias("learner_side"), "checkpoint", signed.alias("signed"))
            .groupBy("learner_id", "learner_side", "checkpoint")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("signed") == 1).alias("wins"),
                 F.avg("signed").alias("mean_reward"))
            .select("learner_id", "learner_side", "checkpoint",
                    F.col("games").cast("long"), F.col("wins").cast("long"),
                    (F.col("wins") / F.col("games")).alias("win_rate"), "mean_reward"))


def board_transitions(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Per-actor transitions of finished games with outcome rewards.

    Per game and actor (turn) in ply order, ``next_board`` is the actor's next
    board; the actor's last move is ``done``.  The final outcome is paid on
    last moves only: X's last move gets r and O's gets -r, except after an
    illegal final move, where the offender's last move gets -10 and the other
    actor's 0.
    """
    fin = games.where("finished").select("game_id", "final_reward", "final_turn")
    m = moves.join(fin, "game_id")
    w = Window.partitionBy("game_id", "turn").orderBy("ply")
    m = m.withColumn("next_board", F.lead("board").over(w))
    last = F.col("next_board").isNull()
    r = F.col("final_reward")
    reward = (F.when(~last, F.lit(0.0))
              .when(r == ILLEGAL, F.when(F.col("turn") == F.col("final_turn"), F.lit(ILLEGAL)).otherwise(0.0))
              .when(F.col("turn") == 1, r).otherwise(-r))
    return m.select("move_id", "game_id", "learner_id", "ts", "turn", "board", "action",
                    reward.alias("reward"), last.alias("done"), "next_board",
                    "board_size")


def game_paths(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Finished games with a legal final move: their action path by ply and outcome.

    A game holds at most one move per cell, so the collected path is bounded
    by the board size.
    """
    ok = games.where(F.col("finished") & (F.col("final_reward") != ILLEGAL)).select("game_id", "outcome")
    paths = (moves.join(ok, "game_id", "left_semi")
             .groupBy("game_id", "board_size")
             .agg(F.array_sort(F.collect_list(F.struct("ply", "action"))).alias("moves")))
    return paths.join(ok, "game_id").select(
        "game_id", "board_size", F.transform("moves", lambda x: x["action"]).alias("path"), "outcome")


def tree_rollup(paths: DataFrame) -> DataFrame:
    """Visit count and value sum for every prefix of every path.

    The value is the outcome from the view of the side to move at that depth:
    +o at even depth, -o at odd depth.  The root (empty path) aggregates every
    game; partial aggregation keeps that hot key cheap.
    """
    nodes = paths.select("board_size", "path", "outcome",
                         F.explode(F.sequence(F.lit(0), F.size("path"))).alias("depth"))
    value = F.when(F.col("depth") % 2 == 0, F.col("outcome")).otherwise(-F.col("outcome"))
    return (nodes.select("board_size", F.slice("path", 1, F.col("depth")).alias("path"),
                         "depth", value.alias("v"))
            .groupBy("board_size", "path")
            .agg(F.first("depth").cast("int").alias("depth"),
                 F.count(F.lit(1)).cast("long").alias("n"),
                 F.sum("v").alias("q")))


def ucb_select(nodes: DataFrame, cs=(1.0, 0.0)) -> DataFrame:
    """Best child per node and exploration constant c by ``-q/n + c*sqrt(2 ln N / n)``.

    Ties go to the smallest action.  ``c = 0`` gives the final move choice.
    """
    children = nodes.where(F.col("depth") >= 1).select(
        "board_size",
        F.slice("path", 1, F.col("depth") - 1).alias("parent_path"),
        F.get(F.col("path"), F.col("depth") - 1).alias("action"),
        "n", "q")
    parents = nodes.select("board_size", F.col("path").alias("parent_path"), F.col("n").alias("parent_n"))
    joined = children.join(parents, ["board_size", "parent_path"])
    joined = joined.withColumn("c", F.explode(F.array(*[F.lit(float(c)) for c in cs])))
    score = (-F.col("q") / F.col("n")
             + F.col("c") * F.sqrt(F.lit(2.0) * F.log(F.col("parent_n").cast("double")) / F.col("n")))
    w = Window.partitionBy("board_size", "parent_path", "c").orderBy(F.col("score").desc(), F.col("action"))
    return (joined.withColumn("score", score)
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("board_size", "parent_path", "c", F.col("action").cast("int"), "score"))
