"""Classes against a comparison of all pairs of invented texts, and odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skein.llm import near_dedup
from skein.llm.near_dedup import EMPHASIS, classes, drop_near_duplicates, near_duplicates
from tests.llm.rows import SCHEMA


def edited_copies(seed=5):
    """Made-up texts of 6 to 900 words, each with exact copies and copies with a few other words."""
    draw, rows = random.Random(seed), []
    for _ in range(60):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([6, 20, 60, 150, 400, 900]))]
        for _ in range(draw.randint(1, 9)):
            own = list(words)
            for _ in range(draw.choice([0, 1, len(words) // 60, len(words) // 25])):
                own[draw.randrange(len(own))] = f"x{draw.randint(0, 5000)}"
            rows.append((len(rows) * 13 % 997, " ".join(own), 0, ""))
    return rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_classes_equal_those_of_all_pairs(spark):
    rows = edited_copies()
    sets = {r[0]: shingles(r[1]) for r in rows}
    df, n = Counter(s for own in sets.values() for s in own), len(rows)
    weigh = lambda s: 1 - EMPHASIS * math.log(df[s] / n) / math.log(n)
    above = {d: d for d in sets}
    top = lambda x: x if above[x] == x else top(above[x])
    close = set()
    for a in sets:
        for b in sets:
            if a < b and (common := sets[a] & sets[b]):
                like = sum(k * weigh(s) for s, k in common.items()) / sum(k * weigh(s) for s, k in (sets[a] | sets[b]).items())
                if like >= 0.8:
                    above[top(a)] = top(b)
                if abs(like - 0.8) < 0.01:
                    close |= {a, b}                  # the sketch may weigh these a little differently
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert found.keys() == sets.keys()
    differ = [(a, b) for a in sets for b in sets if a < b and not {a, b} & close
              and (top(a) == top(b)) != (found[a] == found[b])]
    assert len(differ) <= 0.002 * sum(top(a) == top(b) for a in sets for b in sets if a < b), differ


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"t{i}" for i in range(80))                           # made-up words
    rows = [(i, text + (" end" if i % 2 else ""), i, "x") for i in range(40)]
    rows += [(100, None, 1, None), (101, "", 1, "x"), (102, "", 1, "x"), (103, "other", 1, "x"), (103, "other", 1, "x"), (None, text, 2, "x"), (None, "no id", 2, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sum((r.text or "").startswith("t0") for r in found) == 1
    assert sorted((r.text or "") for r in found if not (r.text or "").startswith("t0")) == ["", "", "", "no id", "other"]
    assert near_duplicates(docs).count() == len(rows)


@pytest.mark.parametrize("job", [near_duplicates, drop_near_duplicates])
def test_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_pages_among_many_of_one_template(spark):
    """Made-up pages share 85 % of their words; each of 150 pairs shares a part of the rest."""
    draw, rows = random.Random(8), []
    template = [f"t{i}" for i in range(340)]
    own = lambda n: [f"p{draw.randrange(10**9)}" for _ in range(n)]
    for i in range(150):
        both = own(26)
        rows += [(2 * i, " ".join(template + both + own(34)), 0, ""), (2 * i + 1, " ".join(template + both + own(34)), 0, "")]
    rows += [(1000 + i, " ".join(template + own(60)), 0, "") for i in range(900)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert sum(found[2 * i] == found[2 * i + 1] for i in range(150)) >= 149
    assert len(set(found.values())) >= 1200 - 151


def test_long_chains_take_few_steps(spark, monkeypatch):
    steps, write = [], near_dedup.materialize
    monkeypatch.setattr(near_dedup, "materialize", lambda df, path: steps.append(path) or write(df, path))
    found = classes(spark.range(1000).selectExpr("id as a", "id + 1 as b")).collect()
    assert len(found) == 1001 and len({r.class_id for r in found}) == 1
    assert len(steps) < 40                                                # two for each step


def test_different_texts_under_one_id_and_clashing_names(spark):
    text = " ".join(f"t{i}" for i in range(30))                           # made-up words
    rows = [(1, text, 5, "a"), (1, "quite another text", 6, "b"), (2, text, 7, "c"), (2, text, 7, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, Shared string")
    found = drop_near_duplicates(docs)
    assert found.columns == docs.columns
    kept = sorted((r.text, r.key) for r in found.collect())
    assert kept in ([("quite another text", 6), (text, 5)], [("quite another text", 6), (text, 7)])


def test_edited_copies_meet_their_original(spark):
    """Made-up texts with 300 copies each, which are similar to the original but not to each other."""
    draw, rows = random.Random(4), []
    for group in range(4):
        words = [f"g{group}w{i}" for i in range(400)]
        for copy in range(301):
            own = list(words)
            for at in draw.sample(range(5, 395, 6), 7 if copy != 150 else 0):
                own[at] = f"x{draw.randrange(10**9)}"
            rows.append((len(rows), " ".join(own), 0, ""))
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert [len({found[301 * group + i] for i in range(301)}) for group in range(4)] == [1] * 4
    assert len(set(found.values())) == 4


def test_similar_pages_that_share_only_what_many_have(spark):
    """Made-up pages of one template with eight gaps, each filled in one of twelve ways; at most three may differ."""
    ways = np.random.default_rng(3).integers(0, 12, (1500, 8))
    rows = [(i, " ".join([f"t{k}" for k in range(36)] + [f"g{gap}w{way}n{k}" if k < 9 else f"t{gap}n{k}" for gap, way in enumerate(own) for k in range(45)]), 0, "")
            for i, own in enumerate(ways.tolist())]
    near = [(i, j) for i, own in enumerate(ways) for j in np.flatnonzero((ways[:i] != own).sum(1) <= 3).tolist()]
    above = list(range(1500))
    top = lambda x: x if above[x] == x else top(above[x])
    for i, j in near:
        above[top(i)] = top(j)
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(near) > 100 and [p for p in near if found[p[0]] != found[p[1]]] == []
    assert len(set(found.values())) == len({top(i) for i in range(1500)})


@pytest.mark.parametrize("most", [50, 1 << 20])
def test_all_pairs_within_reach_are_found(monkeypatch, most):
    monkeypatch.setattr(near_dedup, "PAIRS", most)
    draw = np.random.default_rng(2)
    keys, group, total = np.sort(draw.integers(0, 12, 400)), draw.integers(0, 9, 400) // 4, draw.uniform(50, 90, 400)
    by = np.lexsort((total, keys))
    total, rest = total[by], total[by] * draw.uniform(0.8, 1, 400)
    found = [pair for i, j in near_dedup._within_reach(keys, group, total, rest, 0.8) for pair in zip(i.tolist(), j.tolist())]
    reach = lambda i, j: min(rest[i], rest[j]) >= 0.8 / 1.8 * (total[i] + total[j])
    wanted = {(i, j) for i in range(400) for j in range(i) if keys[i] == keys[j] and group[i] != group[j] and reach(i, j)}
    assert wanted and {(max(p), min(p)) for p in found} == wanted
