"""Spelling variants against a comparison of all words, on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from berth.llm import spelling_trie
from berth.llm.shared import Steps
from berth.llm.spelling_trie import spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = max(a, b, key=len), min(a, b, key=len)
    return len(longer) - len(shorter) == 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def brute_force(texts, least_letters=6, least_uses=5, dominance=5):
    counts = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_uses}
    near = {w: [v for v in words if v != w and one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= dominance * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, n, form[w], words.get(form[w]), root, len(near[w])))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    draw, pool = random.Random(4), set()
    while len(pool) < 120:
        pool.add("".join(draw.choice("abéÿ") for _ in range(draw.randint(6, 9))))
    pool = sorted(pool) + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 2999 + "y", "×÷×÷×÷", "short"]
    runs = [w for w in pool for _ in range(draw.choice([2, 5, 6, 30, 31, 160, 900]))]
    runs += ["chainaaa"] * 5 + ["chainaab"] * 30 + ["chainabb"] * 200 + ["chainbbb"] * 1000
    draw.shuffle(runs)
    texts = [" ".join(runs[i:i + 50]) for i in range(0, len(runs), 50)]
    texts += [None, "", "AAAAAA,aaaaaa-Aaaaaa É1é", texts[0], texts[0], "ÉÉÉÉÉÉ " * 7, "éééééé " * 40]
    docs = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    got = spelling_variants(docs).select("word", "n", "form", "form_n", "root", "n_near").collect()
    want = brute_force(texts)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(row.form and row.root != row.form for row in got)


def test_tables_without_words(spark):
    none = spark.createDataFrame([(1, None, "extra"), (2, "too short", "extra")], SCHEMA)
    assert spelling_variants(none).isEmpty() and spelling_variants(none.where(F.lit(False))).isEmpty()
    single = spark.createDataFrame([(1, "lonely " * 5, "extra")], SCHEMA)
    assert [tuple(r) for r in spelling_variants(single).collect()] == [("lonely", 5, None, None, "lonely", 0)]


def test_only_crowded_edges_are_broadcast(spark):
    words = spark.createDataFrame([(f"word{i:04d}".translate(str.maketrans("0123456789", "abcdefghij")), 9) for i in range(300)],
                                  "word string, n long")
    states, edges = spelling_trie._trie(words, Steps(spark, "few-broadcasts"))
    plan = spelling_trie._step(states, edges)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1
