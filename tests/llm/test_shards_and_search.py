"""Sharding and ranked search against plain versions, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

from berth.llm import range_shards, term_ball_tree
from berth.llm.range_shards import text_size


def shards_of(df, shards):
    rows = range_shards.range_shards(df, shards).withColumn("size", text_size()).collect()
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[r.text or ""].add(r.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and set(slots) <= set(range(shards))
    return rows, sizes, homes


def test_shards_are_equal_and_keep_equal_texts_together(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choice("abc é") for _ in range(int(draw.paretovariate(1.2) * 40) % 4000)) for _ in range(6000)]
    texts += [texts[i % 500] for i in range(1500)] + [None, "", None] + ["copied everywhere " * 8] * 4000
    table = spark.createDataFrame([(i if i % 97 else None, t, "extra", 7) for i, t in enumerate(texts)],
                                  "doc_id long, text string, key string, shard int").repartition(5)
    rows, sizes, homes = shards_of(table, 8)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i if i % 97 else None, t) for i, t in enumerate(texts))
    mean = sum(sizes.values()) / 8
    assert max(sizes.values()) < 1.04 * mean and min(sizes.values()) > 0.96 * mean
    split = [text for text, where in homes.items() if len(where) > 1]
    assert split == ["copied everywhere " * 8] and len(homes[split[0]]) > 1


def test_shards_of_few_documents(spark):
    schema = "doc_id long, text string"
    assert range_shards.range_shards(spark.createDataFrame([], schema), 8).count() == 0
    rows, sizes, _ = shards_of(spark.createDataFrame([(1, None), (1, None), (2, "x" * 100_000), (3, "y")], schema), 8)
    assert len(rows) == 4


def plain_ranks(docs, items, k=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    found = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found:
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    word = lambda: f"{draw.choice('aéß中')}{int(draw.paretovariate(0.7)) % 800}"
    docs = [(i, draw.choice(" ,-\n").join(word() for _ in range(draw.randint(0, 60)))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1].upper()) for i in range(300)] + [(3000, None), (3001, "..."), (None, docs[7][1]), docs[9]]
    items = [(i, docs[draw.randrange(1500)][1]) for i in range(30)] + [(50, None), (51, "?"), (52, "unseen"), (53, docs[7][1] * 3)]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, n string").repartition(3)
    asked = spark.createDataFrame([(*i, "extra") for i in items], "item_id long, text string, terms string")
    want = plain_ranks(docs, items)
    assert sorted(map(tuple, term_ball_tree.rank_documents(table, asked).collect())) == want and len(want) > 250
    monkeypatch.setattr(term_ball_tree, "QUERY_ITEMS", 10)  # several blocks of items
    assert sorted(map(tuple, term_ball_tree.rank_documents(table, asked).collect())) == want
    assert term_ball_tree.rank_documents(table.where("doc_id < 0"), asked).isEmpty()
    assert term_ball_tree.rank_documents(table, asked.where("item_id > 99")).isEmpty()
