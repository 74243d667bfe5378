"""The corpus pipeline on made-up documents."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from shapemeter.llm import mixing, tokens
from shapemeter.session import shared_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "sta", "vi", "rod", "lem")]


def text(seed, size=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(size))


def stored_folders(spark):
    root = f"{shared_dir(spark)}/shapemeter"
    return {os.path.join(job, run) for job in os.listdir(root) if job != "rdd-checkpoints"
            for run in os.listdir(os.path.join(root, job))} if os.path.isdir(root) else set()


def test_result_is_in_training_order_and_alone_on_disk(spark, scratch):
    # One source, so that the mixture takes all. Toxic texts hold made-up swear words; 300 is an exact copy and 301 a near one.
    rows = [(i, text(i) + (" vilgrub vilgrot " * 4 + text(-i, 20)) * (i % 5 == 0), "a") for i in range(200)]
    rows += [(300, rows[1][1].replace(" ", "\n"), "a"), (301, rows[2][1] + " end", "a"), (302, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    before = stored_folders(spark)
    got = corpus_pipeline.run(spark, scratch).orderBy("position").collect()
    assert len(stored_folders(spark) - before) == 1
    ids = {r.doc_id for r in got}
    assert len(ids & {1, 300}) == len(ids & {2, 301}) == 1 and 302 not in ids
    assert len([i for i in ids if i < 200 and i % 5]) >= 155 and len([i for i in ids if i % 5 == 0 and i < 200]) <= 4
    assert len({r.position for r in got}) == len(got)

    kept = docs.where(docs["doc_id"].isin(*ids))
    order = [r.doc_id for r in mixing.mix_documents(kept).collect()]
    assert [r.doc_id for r in got] == order
    codec = tokens.BytePairCodec(tokens.read_vocabulary())
    texts = {i: t for i, t, _ in rows}
    assert all(codec.decode(r.ids) == texts[r.doc_id] and r.n_tokens == len(r.ids) for r in got)
