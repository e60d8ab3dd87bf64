"""Completeness and reward rules on small logs built here, with odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from skein.operators import episodes as E

T0 = datetime(2026, 3, 1)


def hand_steps(spark, rows):
    # Made-up blackjack steps for the test: (step_id, episode_id, step, done, reward).
    data = [(sid, 1, ep, st, "p", T0 + timedelta(seconds=sid), 15, 10, False, None, 1, rw, dn, [2], False)
            for sid, ep, st, dn, rw in rows]
    return spark.createDataFrame(data, "step_id long, table_id long, episode_id long, step int, policy string, "
                                       "ts timestamp, player_sum int, dealer_card int, usable_ace boolean, "
                                       "true_count double, action int, reward double, done boolean, "
                                       "cards array<int>, reshuffled boolean")


def test_hand_completeness_rules(spark):
    rows = [
        (1, 10, 0, False, 0.0), (2, 10, 1, True, 1.0),            # complete
        (3, 11, 0, False, 0.0), (4, 11, 2, True, -1.0),           # gap
        (5, 12, 0, False, 0.0), (6, 12, 0, False, 0.0), (7, 12, 1, True, 1.0),  # repeated step number
        (8, 13, 0, True, 0.0), (9, 13, 1, True, 1.0),             # two done steps
        (10, 14, 0, False, 0.0),                                  # final step lost
        (11, 15, 1, False, 0.0), (12, 15, 2, True, 1.0),          # no step 0
        (13, 16, 0, True, -2.0), (13, 16, 0, True, -2.0),         # delivered twice, complete
    ]
    steps = E.dedupe(hand_steps(spark, rows), "step_id")
    got = {r["episode_id"]: (r["complete"], r["steps"], r["hand_return"])
           for r in E.hand_summary(steps).collect()}
    assert got[10] == (True, 2, 1.0)
    assert got[11][0] is False and got[12][0] is False and got[13][0] is False
    assert got[14][0] is False and got[15][0] is False
    assert got[16] == (True, 1, -2.0)


def board_moves(spark, rows):
    # Made-up board moves for the test: (move_id, game_id, ply, turn, board, action, reward, done).
    data = [(mid, gid, 5, "random", 3, ply, turn, board, act, rw, dn, 100, 1,
             T0 + timedelta(seconds=mid), T0 + timedelta(seconds=mid))
            for mid, gid, ply, turn, board, act, rw, dn in rows]
    return spark.createDataFrame(data, "move_id long, game_id long, learner_id long, opponent string, "
                                       "board_size int, ply int, turn int, board string, action int, "
                                       "reward double, done boolean, checkpoint int, learner_side int, "
                                       "ts timestamp, logged_at timestamp")


def test_board_rewards_and_illegal_final_move(spark):
    rows = [
        # game 1: X wins on its second move
        (1, 1, 0, 1, "111111111", 0, 0.0, False), (2, 1, 1, -1, "211111111", 4, 0.0, False),
        (3, 1, 2, 1, "211101111", 1, 1.0, True),
        # game 2: O plays onto an occupied cell at the end
        (4, 2, 0, 1, "111111111", 0, 0.0, False), (5, 2, 1, -1, "211111111", 0, -10.0, True),
        # game 3: not finished
        (6, 3, 0, 1, "111111111", 0, 0.0, False),
    ]
    moves = E.dedupe(board_moves(spark, rows), "move_id")
    games = E.game_results(moves)
    tr = {r["move_id"]: r for r in E.board_transitions(moves, games).collect()}
    assert set(tr) == {1, 2, 3, 4, 5}
    assert (tr[1]["reward"], tr[1]["done"], tr[1]["next_board"]) == (0.0, False, "211101111")
    assert (tr[2]["reward"], tr[2]["done"]) == (-1.0, True)
    assert (tr[3]["reward"], tr[3]["done"]) == (1.0, True)
    assert (tr[4]["reward"], tr[5]["reward"]) == (0.0, -10.0)
    rates = {(r["learner_side"]): (r["games"], r["wins"], r["mean_reward"])
             for r in E.win_rates(games).collect()}
    # Side 1 (X): game 1 won (+1), game 2 won because O's illegal move loses (+1).
    assert rates[1] == (2, 2, 1.0)
    paths = {r["game_id"]: (r["path"], r["outcome"]) for r in E.game_paths(moves, games).collect()}
    assert paths == {1: ([0, 4, 1], 1.0)}
