"""Each stage of the training-data pipeline on small made-up documents, odd rows among them."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from textsift.llm.stages import staged

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, repeated_row long, id string, row int, cut_id long, size long, label double"


@pytest.fixture(scope="module")
def words():
    draw = np.random.default_rng(8)
    return lambda n: " ".join(f"w{i}" for i in draw.integers(0, 4000, n))


@pytest.fixture(scope="module")
def rows(words):
    """Texts with two exact copies, a passage that two share, nulls, empty and blank texts, and a very long one."""
    passage, copied = words(80), words(120)
    texts = [words(150) for _ in range(30)]
    texts += [copied, copied, f"{words(60)} {passage} {words(60)}", f"{words(60)} {passage} {words(60)}"]
    texts += [None, "", " \n ", words(60_000), "one"]
    return texts


@pytest.fixture(scope="module")
def docs(spark, rows):
    def one(i, text):
        return (i, text, "en", [None, "a", "b"][i % 3], len(text or ""), 7, "x", 1, 2, 3, None)

    return spark.createDataFrame([one(i, text) for i, text in enumerate(rows)], COLUMNS).coalesce(1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, rows):
    """A folder with labels: documents that hold a vile word are toxic."""
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_clean_documents_stay(spark, docs, root):
    left = pipeline.drop_toxic(spark, docs, root)
    assert left.schema == docs.schema and left.count() == docs.count()


def test_one_of_each_copy_stays(spark, docs, root, rows):
    left = pipeline.drop_near_duplicates(spark, docs, root)
    assert left.columns == docs.columns
    found = Counter(r.text if (r.text or "").strip() else None for r in left.collect())
    assert found == Counter({text if (text or "").strip() else None for text in rows})


def test_shared_passages_are_cut_from_later_documents(spark, docs, root, rows):
    left = pipeline.cut_shared_passages(spark, docs, root)
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    assert set(range(len(rows))) - set(found) == {31}
    assert all(found[i].text == rows[i] for i in found if i != 33)
    cut = found[33]
    assert cut.n_chars == len(cut.text) and 115 <= len(cut.text.split()) <= 125


def test_repeats_are_dropped_without_sending_them_to_the_driver(spark, docs, root, capsys):
    pipeline.drop_near_duplicates(spark, docs, root).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_documents_are_mixed_whole(spark, docs, root, rows):
    mixed = pipeline.mix(spark, docs, root)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert set(copies) == set(range(len(rows))) and max(copies.values()) == 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_every_document_is_segmented(spark, docs, root, rows):
    samples = Counter(r.doc_id for r in pipeline.segment(spark, docs, root).select("doc_id").collect())
    assert samples == {i: 2 if text else 1 for i, text in enumerate(rows)}


def test_stages_take_an_empty_table(spark, docs, root):
    for name, stage in pipeline.STAGES:
        if name != "segmentations" or "TOKENIZER_DIR" in os.environ:
            assert stage(spark, docs.limit(0), root).count() == 0, name


def test_staged_tables_leave_no_shuffled_data_behind(spark):
    held = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = held.size()
    counts = staged(spark.range(1000).groupBy("id").count(), "counts")
    assert held.size() <= before
    assert counts.count() == 1000
