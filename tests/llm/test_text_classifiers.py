"""Classifiers on texts made up for the tests: held-out accuracy, and defined results without labels."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from berth.llm import quality_gam, toxicity_cnn


@pytest.fixture(scope="module")
def corpus(spark):
    draw, docs, labels = random.Random(3), [], []
    for i in range(900):
        toxic, poor = draw.random() < 0.25, draw.random() < 0.25
        words = [f"{draw.choice('bcdfgklm')}{draw.choice('aeiou')}{draw.randint(0, 40)}" for _ in range(draw.randint(20, 80))]
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["nastyword", "vileword", "foulwords"])  # stand-ins for insults
        docs.append((i, " ".join(w.upper() + "!!" if poor else w for w in words), draw.choice(["en", "de", None])))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(None, "x", "en"), (1000, None, None), (1001, "", "en"), docs[0]]
    labels += [(None, 1, 1), (5, None, None), labels[3]]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label", [(quality_gam.score_quality, "quality"), (toxicity_cnn.score_toxicity, "toxic")])
def test_held_out_texts_are_told_apart(corpus, score, label):
    docs, labels = corpus
    scored = score(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    known = scored.where("held_out").join(labels.where(f"{label} is not null").distinct(), "doc_id").toPandas()
    assert len(known) > 150 and (known["predicted"] == known[label]).mean() > 0.9
    assert score(docs, labels.limit(0)).select("score").distinct().count() == 1
    assert score(docs.limit(0), labels).count() == 0


def test_every_labelled_text_is_learnt_from(corpus):
    docs, labels = corpus
    rows, shards = toxicity_cnn.labelled_slots(docs, labels, shard_texts=100)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    want = docs.join(known, "doc_id").where(~toxicity_cnn.held_out()).count()
    sizes = toxicity_cnn.sum_over_shards(rows, shards, lambda texts, y, aside: np.array([1, len(texts), y.sum()]))
    assert shards > 5 and list(sizes[:2]) == [shards, want] and 0 < sizes[2] < want
    scored = toxicity_cnn.score_toxicity(docs, labels, shard_texts=100).where("held_out").join(known, "doc_id").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.9


def test_a_task_passes_on_one_sum_for_all_its_shards(spark, corpus):
    rows, shards = toxicity_cnn.labelled_slots(*corpus, shard_texts=30)
    shards_by_task = toxicity_cnn.sum_over_shards(
        rows, shards, lambda texts, y, aside: np.eye(shards)[TaskContext.get().partitionId()])
    assert shards_by_task.sum() == shards > 4 * spark.sparkContext.defaultParallelism
    assert np.count_nonzero(shards_by_task) == spark.sparkContext.defaultParallelism
