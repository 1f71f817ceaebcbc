"""Distributed algorithms checked against brute-force versions on made-up data."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from berth import layout
from berth.functions import quantiles, scan, tree_expr
from berth.operators import registry
from berth.plans import common, modeling
from conftest import dataset


# ---------------------------------------------------------------- exact trees

def brute_tree(rows, numeric, categorical, depth):
    """Direct recursive fit following the exact-tree rules."""
    features = numeric + categorical
    thresholds = {}
    for f in numeric:
        vals = sorted({r[f] for r in rows})
        thresholds[f] = [(a + b) / 2.0 for a, b in zip(vals, vals[1:])]
    freq = {f: Counter(r[f] for r in rows) for f in categorical}

    def grow(node_rows, d):
        n, p = len(node_rows), sum(r["y"] for r in node_rows)
        node = {"n": n, "p": p}
        if d == depth or p == 0 or p == n:
            return node
        best = None
        for fi, f in enumerate(features):
            if f in numeric:
                cands = [(ci, (lambda r, t=t, f=f: r[f] <= t), ("num", t)) for ci, t in enumerate(thresholds[f])]
            else:
                pos = Counter(r[f] for r in node_rows if r["y"] == 1)
                cats = sorted({r[f] for r in node_rows}, key=lambda c: (pos[c], -freq[f][c], c))
                cands = [(k, (lambda r, s=frozenset(cats[:k]), f=f: r[f] in s), ("cat", frozenset(cats[:k])))
                         for k in range(1, len(cats))]
            for ci, goes_left, desc in cands:
                left = [r for r in node_rows if goes_left(r)]
                right = [r for r in node_rows if not goes_left(r)]
                if not left or not right:
                    continue
                pl, pr = sum(r["y"] for r in left), sum(r["y"] for r in right)
                imp = Fraction(pl * (len(left) - pl), len(left)) + Fraction(pr * (len(right) - pr), len(right))
                cand = (imp, fi, ci)
                if best is None or cand < best[0]:
                    best = (cand, f, desc, left, right)
        if best is None:
            return node
        _, f, desc, left, right = best
        node.update(feature=f, desc=desc, left=grow(left, d + 1), right=grow(right, d + 1))
        return node

    return grow(rows, 0)


def brute_predict(tree, row):
    while "feature" in tree:
        kind, arg = tree["desc"]
        v = row[tree["feature"]]
        go_left = v <= arg if kind == "num" else v in arg
        tree = tree["left"] if go_left else tree["right"]
    return (1.0 if 2 * tree["p"] > tree["n"] else 0.0), tree["p"] / tree["n"]


def made_up_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.randint(1, 3), rng.randint(0, 4)
        sex = rng.choice(["male", "female", "Male", " female"])
        y = 1 if rng.random() < (0.8 if sex.strip().lower() == "female" else 0.25) - 0.05 * a + 0.02 * b else 0
        rows.append({"id": i, "y": y, "a": a, "b": b, "sex": sex})
    return rows


def test_shallow_tree_on_passengers_matches_brute_force(spark):
    base = dataset("sf0.001")
    clean = common.clean_raw(common.passengers(spark, base, [layout.KEY] + layout.REQUIRED))
    cols = [layout.KEY, "Survived", "Pclass", "SibSp", "Parch", "Sex"]
    train = [dict(zip(cols, r)) for r in common.train_part(clean).select(*cols).collect()]
    test = [dict(zip(cols, r)) for r in common.test_part(clean).select(*cols).collect()]
    for r in train + test:
        r["y"] = r["Survived"]
    brute = brute_tree(train, ["Pclass", "SibSp", "Parch"], ["Sex"], 2)
    got = Counter((r.PassengerId, r.prediction, round(r.probability, 9))
                  for r in modeling.shallow_tree_exact_features(spark, base).collect())
    want = Counter((r[layout.KEY], brute_predict(brute, r)[0], round(brute_predict(brute, r)[1], 9)) for r in test)
    assert got == want


def test_grid_search_exact_features_matches_brute_force(spark):
    base = dataset("sf0.001")
    clean = common.clean_raw(common.passengers(spark, base, [layout.KEY] + layout.REQUIRED))
    cols = [layout.KEY, "Survived", "Pclass", "SibSp", "Parch", "Sex"]
    folded = common.train_part(clean).withColumn("fold", F.expr(
        "CAST(conv(substr(md5(concat('10:', CAST(PassengerId AS STRING))), 1, 8), 16, 10) AS BIGINT) % 100 % 5"))
    rows = [dict(zip(cols + ["fold"], r)) for r in folded.select(*cols, "fold").collect()]
    for r in rows:
        r["y"] = r["Survived"]
    want = {}
    for depth in modeling.DEPTHS:
        accs = []
        for k in range(5):
            tree = brute_tree([r for r in rows if r["fold"] != k], ["Pclass", "SibSp", "Parch"], ["Sex"], depth)
            held = [r for r in rows if r["fold"] == k]
            accs.append(sum(brute_predict(tree, r)[0] == r["y"] for r in held) / len(held))
        want[depth] = sum(accs) / 5
    got = {(r.maxDepth, r.maxBins): r.mean_accuracy for r in modeling.grid_search_exact_features(spark, base).collect()}
    assert len(got) == 20
    for (depth, _), value in got.items():
        assert value == pytest.approx(want[depth])


# ---------------------------------------------------------------- running aggregates

def test_blocked_running_matches_plain_running(spark):
    rng = random.Random(7)
    rows = [(i, "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"]), rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = scan.running(df, ["k"], "seq", "v", how="sum", out="s", block_rows=17)
    got_max = scan.running(df, ["k"], "seq", "v", how="max", out="m", inclusive=False, block_rows=17)
    got_min = scan.running(df, ["k"], "seq", "v", how="min", out="m", inclusive=False, reverse=True, block_rows=17)
    s, mx, mn = {}, {}, {}
    acc, best = Counter(), {}
    for seq, k, v in rows:
        mx[seq] = best.get(k)
        acc[k] += v
        s[seq] = acc[k]
        best[k] = v if best.get(k) is None else max(best[k], v)
    low = {}
    for seq, k, v in reversed(rows):
        mn[seq] = low.get(k)
        low[k] = v if low.get(k) is None else min(low[k], v)
    assert {r.seq: r.s for r in got.collect()} == s
    assert {r.seq: r.m for r in got_max.collect()} == mx
    assert {r.seq: r.m for r in got_min.collect()} == mn


# ---------------------------------------------------------------- exact quantiles

def test_exact_quantile_by_refinement(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS", 4)
    rng = random.Random(3)
    values = [rng.choice([0.0, 1.5, 2.25, 7.0]) + rng.random() * (rng.random() < 0.5) for _ in range(500)]
    values += [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = sorted(v for v in values if v is not None and v == v)
    for q in [0.01, 0.25, 0.5, 0.99, 1.0]:
        value, n = quantiles.exact_quantile(df, "x", q)
        assert n == len(clean)
        assert value == clean[quantiles.rank_of(q, n) - 1]


def test_exact_quantile_over_the_whole_range_of_doubles(spark):
    ordered = [float("-inf"), -1.7e308, -1.0, 0.0, 5e-324, 1e-323, 1.0, 1.6e308, 1.7e308, float("inf")]
    df = spark.createDataFrame([(x,) for x in reversed(ordered)], "x double")
    assert [quantiles.value_at_rank(df, "x", k + 1) for k in range(len(ordered))] == ordered


# ---------------------------------------------------------------- registry replay

def replay_production(events):
    """Apply events one by one, in seq order; return the production pick after each."""
    versions, out = {}, {}
    for seq, name, action, version, stage, _ in sorted(events):
        vs = versions.setdefault(name, [])
        if action == "register":
            vs.append({"stage": "None", "live": True})
        elif action == "transition" and version is not None and 1 <= version <= len(vs) and vs[version - 1]["live"]:
            canon = {"none": "None", "staging": "Staging", "production": "Production", "archived": "Archived"}
            if stage is not None and stage.lower() in canon:
                vs[version - 1]["stage"] = canon[stage.lower()]
        elif action == "delete_version" and version is not None and 1 <= version <= len(vs):
            vs[version - 1]["live"] = False
        elif action == "delete_model":
            for v in vs:
                v["live"] = False
        prod = [i + 1 for i, v in enumerate(vs) if v["live"] and v["stage"] == "Production"]
        out[seq] = max(prod) if prod else None
    return out


def test_production_timeline_matches_replay(spark):
    rng = random.Random(11)
    events, seq = [], 0
    for _ in range(400):
        seq += rng.randint(1, 3)
        name = "hot" if rng.random() < 0.7 else rng.choice(["m1", "m2"])
        r = rng.random()
        if r < 0.15:
            events.append((seq, name, "register", None, None, f"run{seq}"))
        elif r < 0.85:
            events.append((seq, name, "transition", rng.randint(0, 8),
                           rng.choice(["Production", "production", "Staging", "Archived", "None", "Bogus"]), None))
        elif r < 0.97:
            events.append((seq, name, "delete_version", rng.randint(1, 8), None, None))
        else:
            events.append((seq, name, "delete_model", None, None, None))
    df = spark.createDataFrame(events, "seq long, name string, action string, version int, stage string, source string")
    annotated = registry.annotate(df)
    got = {r.seq: r.production_version
           for r in registry.production_timeline(annotated, registry.lifecycle(annotated)).collect()}
    assert got == replay_production(events)


# ---------------------------------------------------------------- MLlib tree cuts


def test_trees_compiled_in_groups_score_as_one(spark):
    base = dataset("odd")
    models = dict(sorted(common.trees(spark, base).items())[:3])
    rows = common.clean_raw(common.passengers(spark, base, [layout.KEY] + layout.REQUIRED))
    score = lambda **size: Counter(map(tuple, tree_expr.score_many(
        rows, models, layout.TREE_FEATURES, [layout.KEY], **size).collect()))
    assert len(models) > 1 and len(tree_expr.tree_groups(models, 1)) == len(models)
    assert score(group_nodes=1) == score()
    assert tree_expr.score_many(rows, {}, layout.TREE_FEATURES, [layout.KEY]).count() == 0


def test_each_row_passes_through_its_own_tree(spark):
    base = dataset("odd")
    models = dict(sorted(common.trees(spark, base).items())[:3])
    names = F.array(*map(F.lit, [*models, -1, None]))
    rows = (common.clean_raw(common.passengers(spark, base, [layout.KEY] + layout.REQUIRED)).distinct()
            .withColumn("served_by", F.get(names, (F.col(layout.KEY) % (len(models) + 2)).cast("int"))))
    want = tree_expr.score_many(rows, models, layout.TREE_FEATURES, rows.columns).where("artifact_id = served_by")
    for size in ({}, {"group_nodes": 1}):
        got = tree_expr.score_assigned(rows, models, layout.TREE_FEATURES, "served_by", **size)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.drop("artifact_id").collect()))


def test_blocked_rank_with_infinite_and_missing_order(spark, monkeypatch):
    from berth.operators import history
    monkeypatch.setattr(scan, "BLOCK_ROWS", 7)
    monkeypatch.setattr(scan.running_many, "__defaults__", (7, True))
    monkeypatch.setattr(scan.running, "__defaults__", ("sum", "running", True, False, 7, True))
    rows = [("e", float(v)) for v in range(40)] + [("e", None)] * 5 + [("e", float("nan"))] * 3 + [("f", 1.0)]
    df = spark.createDataFrame(rows, "experiment string, accuracy double")
    got = sorted((r.experiment, r.accuracy if r.accuracy == r.accuracy else -1.0, r.rank)
                 for r in history.competition_rank(df, "experiment", "accuracy").collect()
                 if r.accuracy is not None)
    assert got[0] == ("e", -1.0, 41)
    assert ("e", 39.0, 1) in got and ("e", 0.0, 40) in got and ("f", 1.0, 1) in got


def test_tuned_tree_beats_majority_baseline(spark):
    from berth.operators import metrics
    base = dataset("sf0.01")
    clean = modeling.model_rows(common.clean_rows(spark, base))
    baseline = metrics.accuracy(metrics.baseline_predict(common.train_part(clean), common.test_part(clean),
                                                         layout.LABEL), layout.LABEL).first()["accuracy"]
    tuned = modeling.final_model(spark, base).first()
    assert tuned.test_accuracy > baseline
