"""Quality scores on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from shapemeter.llm import quality

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "sta", "vi", "rod", "lem")]


def text(i, size=80):
    """Prose if ``i`` isn't divisible by 3; else shouting, one word again and again, or symbols."""
    rng = random.Random(i)
    words = [rng.choice(WORDS) for _ in range(size)]
    if i % 3:
        return " ".join(words) + "."
    return (" ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * size), "#$ ".join(words))[i // 3 % 3]


def test_quality_on_held_out_texts(spark):
    rows = [(i, text(i), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x"), (902, text(1, 300_000), "x"),
                                                      (None, text(1), "x")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(220)] + [(None, 0), (230, None), (231, 7)],
                                   "doc_id long, quality int")
    model = quality.learn(docs, labels)
    got = quality.score_quality(docs, model).collect()
    assert len(got) == len(rows) + 1 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert np.mean([(scores[i] >= quality.GOOD) == (i % 3 > 0) for i in range(220, 300)]) >= 0.95
    assert scores[902] > scores[0]
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_every_labelled_text_is_learned_from(spark):
    """The few poor texts are the last by the hash that orders the pairs."""
    ids = [r.id for r in spark.range(8200).orderBy(F.xxhash64("id"), "id").collect()]
    poor = set(ids[8100:])
    docs = spark.createDataFrame([(i, text(3 * (3 * i + 2) if i in poor else 3 * i + 1, 8)) for i in ids],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i not in poor)) for i in ids], "doc_id long, quality int")
    scores = quality.score_quality(docs, quality.learn(docs, labels)).collect()
    assert all((r.score >= quality.GOOD) == (r.doc_id not in poor) for r in scores)


def test_one_class_of_labels_gives_no_model(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert quality.learn(docs, labels) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {1.0}


def test_preferences_reach_the_least_loss():
    rng = np.random.default_rng(3)
    differences = rng.standard_normal((2000, 4)) + [0.5, 0, -0.3, 0]

    def loss(weights):
        return np.log1p(np.exp(-differences @ weights)).mean() + quality._RIDGE / 2 * weights @ weights

    found = quality.fit_preferences(differences)
    slope = [(loss(found + d) - loss(found - d)) / 2e-4 for d in np.eye(4) * 1e-4]
    assert np.allclose(slope, 0, atol=1e-6)
