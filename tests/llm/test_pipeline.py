"""The corpus pipeline from raw documents to packed pieces, on made-up documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, and texts that pass the word rules but look like the ones labelled poor; with clashing columns."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(12))
    poor = lambda: " ".join(rng.choice(words).upper() + rng.choice(["!!!", " $$$", " ###", " ***"]) for _ in range(110))
    rows = [(i, poor() if i % 4 == 0 else prose(), f"s{i % 3}", i % 4 != 0) for i in range(600)]
    rows += [(1000, rows[1][1], "s0", True), (1001, None, "s1", False), (1002, "", "s1", False), rows[2]]
    folder = tmp_path_factory.mktemp("corpus")
    clash = [(i, text, "en", source, 1, "mine", 7, 8, 9.5) for i, text, source, _ in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, gone_id long, trusted_id long, score double"
    spark.createDataFrame(clash, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    # Labels only every second poor document, and few enough good ones that the n-gram rule keeps poor texts.
    labels = [(i, int(good), 0) for i, _, _, good in rows[:600] if i % 8 == 0 or i % 3 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {i: good for i, _, _, good in rows}


def test_the_classifier_drops_poor_documents_and_keeps_columns(spark, corpus):
    folder, good = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600")
    kept = corpus_pipeline.keep_by_model(spark, docs, folder)
    assert kept.columns == docs.columns and {tuple(r[5:]) for r in kept.collect()} == {("mine", 7, 8, 9.5)}
    got = {r.doc_id for r in kept.collect()}
    assert len(got & {i for i in range(600) if not good[i]}) <= 5 and len(got & {i for i in range(600) if good[i]}) >= 440


def test_all_stages_hand_on_their_rows(spark, corpus):
    folder, good = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns[:2] == ["doc_id", "text"] and docs.count() > 0, name
    left = Counter(r.doc_id for r in docs.collect())
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == set(left) and max(left.values()) <= 3
    assert not packed & {1000, 1001, 1002} and sum(not good[i] for i in packed) <= 5
