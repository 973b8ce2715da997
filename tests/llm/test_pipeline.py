"""The corpus pipeline and each of its stages on odd rows."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture
def folder(spark, odd_documents, tmp_path):
    docs = odd_documents.select(COLUMNS)
    # Made-up rows: clean documents without an id, one of them twice, and one that holds a benchmark item.
    item = " ".join(f"question{i}" for i in range(12))
    texts = [docs.where(f"doc_id = {i}").first().text[::-1] for i in (1, 2)]
    rows = [(None, texts[0], "en", "site", 9), (None, texts[0], "en", "site", 9), (None, texts[1], "en", None, 9)]
    rows += [(900, f"{texts[0]} and {item} {texts[1]}", "en", "site", 9), (None, f"{texts[1]} or {item} {texts[1]}", "en", "site", 9)]
    docs.union(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts


def test_every_stage_keeps_what_it_should(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, path), "stage")
        assert docs.columns == COLUMNS and docs.where("doc_id is null").count() == 0, name
        held = [r.text for r in docs.collect()]
        if name == "near duplicates":
            assert len(held) == docs.select("doc_id").distinct().count()
    assert held.count(texts[0]) == held.count(texts[1]) == 1
    assert not any("question3" in text for text in held)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.where("start = 0").count() == len(held)


def test_documents_without_an_id_stay(spark, odd_documents):
    docs = odd_documents.select(COLUMNS).where("doc_id in (1, 2)").withColumn("doc_id", F.lit(None).cast("long"))
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_no_documents(spark, no_documents, tmp_path):
    no_documents.select(COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_ids_of_dropped_copies_are_joined_with_texts(spark, monkeypatch):
    stored, saved = {}, corpus_pipeline.saved
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, label: stored.setdefault(label, saved(df, label)))
    # Made-up texts; the last is a copy.
    texts = ["one two three four five", "red green blue black white", "north south east west up", "one two three four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1, 2]
    assert [[r.doc_id for r in table.collect()] for table in stored.values()] == [[3]]
