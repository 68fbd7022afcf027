"""The stages of the corpus pipeline on small tables. All texts are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder, texts):
    """Documents (doc_id, text), written and read again as the pipeline does."""
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], COLUMNS).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture
def texts():
    pick = random.Random(11)
    return [" ".join(f"w{pick.randrange(900)}" for _ in range(60)) for _ in range(6)]


def test_one_copy_of_every_text_stays(spark, scratch_dir, texts):
    a, b, c, d, *_ = texts
    # Document 1 has two texts, one of them a copy of document 2; document 3 is repeated as a whole.
    rows = [(1, a), (1, b), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (None, a), (4, None), (5, "")]
    docs = stored(spark, f"{scratch_dir}/docs", rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", a, b, c, d])


def test_documents_with_benchmark_items_go(spark, scratch_dir, texts):
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = stored(spark, f"{scratch_dir}/docs", [(1, f"so {texts[0]} ends"), (1, texts[1]), (2, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {texts[1], None}


def test_documents_of_bad_quality_go(spark, scratch_dir):
    pick = random.Random(12)
    make = lambda good: " ".join(pick.choice(["river", "stone", "light", "ground"]) + ("" if good else "$$#") for _ in range(40))
    rows = [(i, make(i % 2)) for i in range(300)]
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, stored(spark, f"{scratch_dir}/docs", [*rows, (1, rows[1][1])]), scratch_dir)
    assert sorted(r.doc_id for r in kept.collect()) == sorted([1, *range(1, 300, 2)])


def test_secrets_go_and_every_document_is_encoded(spark, scratch_dir, texts):
    # A made-up credential.
    docs = stored(spark, f"{scratch_dir}/docs", [(1, 'password="x7$Kq!m2"'), (1, texts[0]), (2, None)])
    clean = corpus_pipeline.redact_secrets(spark, docs, scratch_dir)
    assert {r.text: r.n_chars for r in clean.collect()} == {'password="[SECRET]"': 19, texts[0]: len(texts[0]), None: None}
    encoded = corpus_pipeline.encode(spark, clean, scratch_dir).collect()
    assert sorted(bool(r.n_tokens) for r in encoded) == [False, True, True]
