"""Each stage of the corpus pipeline on small made-up documents, and all of them together."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone garden window bread music paper winter summer travel market school letter forest engine coffee island mirror bridge planet".split()
PASSAGE = "which of these seven metals melts at the lowest temperature when heated slowly in air"
SECRET = "password = made-up-for-this-test-123"
TOXIC, COPY, LEAK, KEY, EMPTY = 5, 200, 201, 202, 203


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(("", "s")) for _ in range(80)) for _ in range(200)]
    toxic = [i % 4 == 1 for i in range(200)]
    texts = [t + " you stupid worthless idiots" * 5 if bad else t for t, bad in zip(texts, toxic)]
    texts += [texts[2] + " end", f"{texts[3][::-1]} {PASSAGE} {texts[6][::-1]}", f"{texts[7][::-1]} {SECRET}", None]
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, len(t or ""), "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, node string"),
        "labels": ([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int"),
        "benchmark": ([("q1", PASSAGE), ("q2", None)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}

    def after(stage):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        return {r.doc_id: r.text for r in out.collect()}

    clean = after(corpus_pipeline.drop_toxic)
    assert TOXIC not in clean and len(clean.keys() & {i for i in range(200) if i % 4 != 1}) >= 145 and EMPTY in clean
    assert before.keys() - after(corpus_pipeline.drop_near_copies).keys() == {COPY}
    cut = after(corpus_pipeline.drop_benchmark_passages)
    assert PASSAGE not in cut[LEAK] and {i: t for i, t in cut.items() if i != LEAK} == {i: t for i, t in before.items() if i != LEAK}
    masked = after(corpus_pipeline.mask_secrets)
    assert SECRET not in masked[KEY] and masked[0] == before[0]


def test_run(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert {0, LEAK, KEY, EMPTY} <= packed and not {TOXIC, COPY} & packed
