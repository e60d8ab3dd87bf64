"""Q-learning jobs against plain-Python versions of the same definitions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from skein.plans import blackjack_jobs as B
from tests.conftest import data_folder

STATE = ["player_sum", "dealer_card", "usable_ace"]
NEXT = ["next_sum", "next_dealer", "next_ace"]


def sweeps(rows, key, nxt, domain, alpha, gamma, n_sweeps):
    """Synchronous sweeps written directly from the definition."""
    by_pair = defaultdict(list)
    for r in rows:
        by_pair[key(r) + (r["action"],)].append(r)
    q = {k: 0.0 for k in by_pair}
    for _ in range(n_sweeps):
        per_state = defaultdict(list)
        for (*s, a), v in q.items():
            per_state[tuple(s)].append(v)

        def value(s):
            vals = per_state.get(s, [])
            best = max(vals) if vals else 0.0
            return max(best, 0.0) if len(vals) < domain(s) else best

        new = {}
        for k, trs in by_pair.items():
            t = sum(r["reward"] + (0.0 if r["done"] else gamma * value(nxt(r))) for r in trs) / len(trs)
            new[k] = q[k] + alpha * (t - q[k])
        q = new
    return q, by_pair


@pytest.fixture(scope="module")
def bj_rows(spark):
    return [r.asDict() for r in B.blackjack_transitions(spark, data_folder("sf0.01")).collect()]


def test_blackjack_q_table_matches_definition(spark, bj_rows, scratch):
    q, pairs = sweeps(bj_rows, lambda r: tuple(r[c] for c in STATE), lambda r: tuple(r[c] for c in NEXT),
                      lambda s: 3, B.Q_ALPHA, B.Q_GAMMA, B.Q_SWEEPS)
    got = B.blackjack_q_learning(spark, data_folder("sf0.01"), scratch).collect()
    assert len(got) == len(q)
    for r in got:
        k = (r["player_sum"], r["dealer_card"], r["usable_ace"], r["action"])
        assert r["n"] == len(pairs[k])
        assert r["q"] == pytest.approx(q[k], rel=1e-9, abs=1e-12)


def test_blackjack_fit_resumes_from_saved_sweeps(spark, scratch):
    root = data_folder("sf0.001")
    first = {tuple(r[:4]): r["q"] for r in B.blackjack_q_learning(spark, root, scratch).collect()}
    again = {tuple(r[:4]): r["q"] for r in B.blackjack_q_learning(spark, root, scratch).collect()}
    assert first == again


def test_duplicated_transitions_keep_q(spark, bj_rows):
    q1, _ = sweeps(bj_rows, lambda r: tuple(r[c] for c in STATE), lambda r: tuple(r[c] for c in NEXT),
                   lambda s: 3, 0.1, 1.0, 5)
    q2, _ = sweeps(bj_rows + bj_rows, lambda r: tuple(r[c] for c in STATE), lambda r: tuple(r[c] for c in NEXT),
                   lambda s: 3, 0.1, 1.0, 5)
    assert q1 == pytest.approx(q2)


def test_td_targets_and_greedy_follow_the_table(spark, bj_rows, scratch):
    root = data_folder("sf0.01")
    q, _ = sweeps(bj_rows, lambda r: tuple(r[c] for c in STATE), lambda r: tuple(r[c] for c in NEXT),
                  lambda s: 3, B.Q_ALPHA, B.Q_GAMMA, B.Q_SWEEPS)
    per_state = defaultdict(dict)
    for (*s, a), v in q.items():
        per_state[tuple(s)][a] = v
    td = {r["step_id"]: r for r in B.blackjack_td_targets(spark, root, scratch + "/td").collect()}
    for r in bj_rows:
        acts = per_state.get(tuple(r[c] for c in NEXT), {})
        boot = 0.0 if r["done"] else max([*acts.values(), *([0.0] if len(acts) < 3 else [])])
        target = r["reward"] + boot
        assert td[r["step_id"]]["target"] == pytest.approx(target, abs=1e-9)
        qsa = per_state[tuple(r[c] for c in STATE)][r["action"]]
        assert td[r["step_id"]]["residual"] == pytest.approx(target - qsa, abs=1e-9)
    greedy = B.greedy_policy(spark, root, scratch + "/greedy").collect()
    assert len(greedy) == len(per_state)
    for g in greedy:
        acts = per_state[(g["player_sum"], g["dealer_card"], g["usable_ace"])]
        values = [acts.get(a, 0.0) for a in range(3)]
        assert g["action"] == values.index(max(values))
        assert g["q"] == pytest.approx(max(values), abs=1e-12)


def test_param_sweep_grid_and_best(spark, scratch):
    rows = B.param_sweep(spark, data_folder("sf0.001"), scratch).collect()
    assert len(rows) == 42
    for g in B.SWEEP_GAMMAS:
        sub = [r for r in rows if r["gamma"] == g]
        best = [r for r in sub if r["best"]]
        assert len(best) == 1
        scored = [r for r in sub if r["score"] is not None]
        if scored:
            low = min(r["score"] for r in scored)
            assert best[0]["score"] == low
            assert best[0]["alpha"] == min(r["alpha"] for r in scored if r["score"] == low)


def test_q_replay_worked_example():
    # Q 0.2, alpha 0.5, reward 1, gamma 0.9, next maximum 0.5 -> 0.825
    q = 0.2
    assert q + 0.5 * (1 + 0.9 * 0.5 - q) == pytest.approx(0.825)


def test_param_sweep_scores_match_definition(spark, scratch):
    import datetime as dt

    root = data_folder("sf0.01")
    rows = [r.asDict() for r in B.blackjack_transitions(spark, root).collect()]
    starts = {}
    for r in rows:
        starts[r["episode_id"]] = min(starts.get(r["episode_id"], r["ts"]), r["ts"])
    cut = dt.datetime(2026, 6, 1)
    train = [r for r in rows if starts[r["episode_id"]].replace(tzinfo=None) < cut]
    held = [r for r in rows if starts[r["episode_id"]].replace(tzinfo=None) >= cut]
    got = {(r["gamma"], r["alpha"]): r["score"] for r in B.param_sweep(spark, root, scratch).collect()}
    for gamma, alpha in [(0.5, 0.1), (1.0, 1e-3), (0.9, 1.0)]:
        q, _ = sweeps(train, lambda r: tuple(r[c] for c in STATE), lambda r: tuple(r[c] for c in NEXT),
                      lambda s: 3, alpha, gamma, B.Q_SWEEPS)
        per_state = defaultdict(dict)
        for (*s, a), v in q.items():
            per_state[tuple(s)][a] = v
        total = 0.0
        for r in held:
            acts = per_state.get(tuple(r[c] for c in NEXT), {})
            boot = 0.0 if r["done"] else max([*acts.values(), *([0.0] if len(acts) < 3 else [])])
            total += abs(r["reward"] + gamma * boot - per_state.get(tuple(r[c] for c in STATE), {}).get(r["action"], 0.0))
        assert got[(gamma, alpha)] == pytest.approx(total / len(held), rel=1e-9)
