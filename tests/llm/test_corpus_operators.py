"""Corpus operators against brute force, on small tables made up for the tests.

The documents hold nulls, empty texts, repeated rows, a null id, and an extra
column whose name the operators use themselves.
"""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from text_rules import brute_shingles

from berth.llm import decontamination, html_layout, line_chunks, ngram_join, packing, secret_novelty, token_counts, vector_tree
from berth.session import run_folder

SCHEMA = "doc_id long, text string, node string"


def words(draw, n):
    return [f"w{draw.randint(0, 5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    base = words(draw, 120)
    out = [(i, " ".join(words(draw, draw.randint(1, 90)))) for i in range(40)]
    for i in range(40, 60):  # edited copies of one text, each edit elsewhere
        copy = list(base)
        copy[draw.randrange(120)] = f"edit{i}"
        out.append((i, " ".join(copy)))
    out += [(60, " ".join(base)), (61, " ".join(base).upper()), (62, None), (63, ""), (64, " \n"), (3, out[3][1]),
            (None, " ".join(base)), (65, "tiny text"), (66, "Tiny  text")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, rows, empty):
    sets, group = [brute_shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in set(group)}
    want = Counter((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group))
    assert Counter(map(tuple, ngram_join.ngram_jaccard_groups(docs).collect())) == want
    assert ngram_join.ngram_jaccard_groups(empty).count() == 0


def test_documents_that_share_a_passage(spark):
    draw = random.Random(12)
    rows = []
    for passage in (words(draw, 60) for _ in range(4)):
        for share in (30, 12, 8, 5):  # words of its own: the fewer, the more alike
            rows += [" ".join(words(draw, share) + passage) for _ in range(12)]
    sets, group = [brute_shingles(text) for text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    table = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(rows)], SCHEMA).repartition(3)
    got = {r.doc_id: r.component_id for r in ngram_join.ngram_jaccard_groups(table).collect()}
    assert [got[i] for i in range(len(rows))] == [group.index(g) for g in group] and 4 < len(set(group)) < len(rows)


def test_one_document_of_each_group_stays(spark, docs, rows):
    other = " ".join(words(random.Random(1), 50))
    again = [(60, other), (61, other), (None, "alone without an id"), (None, "alone without an id")]
    table = docs.unionByName(spark.createDataFrame([(*r, "extra") for r in again], SCHEMA))
    kept = Counter((r.doc_id, r.text) for r in ngram_join.one_per_group(table).collect())
    group = {r.doc_id: r.component_id for r in ngram_join.ngram_jaccard_groups(docs).collect() if r.doc_id is not None}
    want = Counter({(i, text) for i, text in rows if i is not None and group[i] == i})
    assert kept == want + Counter([(60, other), (None, "alone without an id")])


def test_leaks_by_brute_force(spark, docs, rows, empty):
    items = [(1, " ".join((rows[60][1]).split()[10:40])), (2, " ".join(rows[5][1].split()[:30]) + " and more"), (3, None),
             (4, "too short"), (None, rows[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = Counter((i, item) for i, text in rows for item, wanted in items if item and len((wanted or "").split()) >= 5
                   and len(brute_shingles(text) & brute_shingles(wanted)) >= 0.8 * len(brute_shingles(wanted)))
    found = decontamination.find_leaks(docs, table)
    assert Counter((r.doc_id, r.item_id) for r in found.collect()) == want and want
    assert decontamination.without_leaks(docs, table).count() == len(rows) - len({i for i, _ in want})
    assert decontamination.find_leaks(empty, table).count() == 0


def test_repeated_passages_go_once(spark, empty):
    draw = random.Random(5)
    passage = "\n".join(" ".join(words(draw, 12)) for _ in range(6))
    own = [f"{' '.join(words(draw, 9))}\n{' '.join(words(draw, 9))}" for _ in range(8)]
    rows = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}") for i in range(4)] + [(i, own[i]) for i in range(4, 8)] + [
        (8, None), (9, ""), (10, "one line\n")]
    table = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert [got[i].text for i in (0, 4, 5, 6, 7, 8, 9, 10)] == [dict(rows)[i] for i in (0, 4, 5, 6, 7, 8, 9, 10)]
    for i in (1, 2, 3):
        assert got[i].removed_lines >= 4 and got[i].text.startswith(own[i]) and got[i].text.endswith(own[i][::-1])
    assert got[0].node == "extra" and line_chunks.remove_repeated_chunks(empty).count() == 0
    again = line_chunks.remove_repeated_chunks(line_chunks.remove_repeated_chunks(table))
    assert again.columns == [*table.columns, "removed_lines"] and again.agg(F.sum("removed_lines")).first()[0] == 0
    named = table.withColumn("removed_lines", F.lit("own"))
    assert {r.removed_lines for r in line_chunks.drop_repeated_passages(named).collect()} == {"own"}


def test_each_wording_of_a_passage_stays_once(spark):
    draw = random.Random(6)
    lines = [" ".join(words(draw, 12)) for _ in range(12)]
    forms = ["\n\n".join(lines), "\n".join(lines).upper(), "\n".join(lines)]
    table = spark.createDataFrame([(i, forms[min(i, 2)], "extra") for i in range(6)], SCHEMA)
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert [got[i].text for i in range(3)] == forms
    assert all(got[i].removed_lines >= 8 for i in (3, 4, 5))


def test_short_items_are_found_as_a_run_of_words(spark):
    texts = ["well, The  answer\nis here", "the is answer", "answer", "one two three four five", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "the answer is"), (2, "Answer"), (3, "two three four five"), (4, ""), (5, " "), (6, None),
                                   (7, "one two three four five")], "item_id long, text string")
    found = decontamination.find_leaks(table, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 2), (1, 2), (2, 2), (3, 3), (3, 7)]
    assert all(r.n_item_shingles == r.n_shared == 1 for r in found)


def without_repeats(texts):
    """The lines of each text outside every run of two lines and ten words or more that came before."""
    first, out = {}, []
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 2, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if len(run.split()) >= 10:
                    where, there = first.setdefault(run, (number, start))
                    if (where, there) != (number, start):
                        gone |= set(range(max(start, there + end - start) if where == number else start, end))
        out.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return out


def test_short_passages_are_always_found_whole(spark):
    draw = random.Random(7)
    pool = [" ".join(words(draw, draw.choice([1, 3, 6, 12]))) for _ in range(60)]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randint(1, 12))) for _ in range(150)]
    texts += ["\n".join([pool[i], pool[i], pool[i], pool[i]]) for i in range(20)]
    for i in range(40):
        pair = f"{' '.join(words(draw, 8))}\n{' '.join(words(draw, 8))}"
        texts += [f"before {i}\n{pair}\nafter {i}", f"other {i}\n{pair}\nend {i}"]
    table = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table).collect()}
    want = without_repeats(texts)
    assert [got[i] for i in range(len(texts))] == want and want[-1] == "other 39\nend 39"


def test_neighbours_against_all_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 1500)] + 0.4 * draw.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]  # one vector many times: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16),
                                                               (5060, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_tree.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 1500, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]) & set(got[i]))
    assert sorted(got) == list(range(0, 1500, 20)) and hits >= 0.9 * 20 * len(got)
    assert vector_tree.nearest_vectors(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_thousands_of_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "CELL_MOST", 1500)  # the crowded cell is dealt to several tasks
    monkeypatch.setattr(vector_tree, "QUERIES_MOST", 100)
    draw = np.random.default_rng(5)
    vectors = np.concatenate([np.tile(draw.normal(size=8), (6000, 1)), draw.integers(-1, 2, (2000, 8)) * 0.5 + 1])
    rows = [(i, [float(x) for x in v], i % 40 == 0) for i, v in enumerate(vectors)] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, asks boolean")
    vectors, hits = vectors.astype(np.float32).astype(float), 0
    got = vector_tree.nearest_vectors(table, F.col("asks")).toPandas().groupby("query_id")
    for i in range(0, 8000, 40):
        scores = np.einsum("ij,j->i", vectors, vectors[i])
        order = [v for v in np.lexsort((np.arange(8000), -scores)) if v != i][:20]
        hits += len(set(order) & set(got.get_group(i)["vec_id"]))
    assert got.ngroups == 200 and hits >= 0.9 * 20 * 200


def tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, rows):
    path, cache = tokenizer("piece_bpe_32k.model"), run_folder(spark, "test-cache")
    first = sorted(map(str, token_counts.count_tokens(docs, path, cache, limit=100).collect()))
    stored = spark.read.parquet(cache).count()
    assert stored == len({text or "" for _, text in rows})
    assert sorted(map(str, token_counts.count_tokens(docs, path, cache, limit=100).collect())) == first
    assert spark.read.parquet(cache).count() == stored and len(first) == len(rows)


def test_packing_is_gapless_and_whole(docs, rows, empty):
    import tokenizers
    path = tokenizer("word_bpe_49k.json")
    encoder, want = tokenizers.Tokenizer.from_file(path), Counter()
    for i, text in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start:start + 128]
            want[i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack_documents(docs, path, capacity=128, block_items=20).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    places = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 128
    assert len(places) <= 1.25 * sum(n * row[3] for row, n in want.items()) / 128 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_scans_keep_every_row(spark, docs, rows, empty):
    assert secret_novelty.find_secrets(docs).count() == len(rows)
    assert secret_novelty.find_secrets(empty).count() == 0
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    assert html_layout.extract_text(pages).count() == len(rows)
