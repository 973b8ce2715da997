"""Every operator gives its defined result for odd rows and for empty tables."""

import pytest
from pyspark.sql import functions as F

from strata.llm import chat, chunks, contamination, interpolation, language, packing, quality, secrets, shards, simhash


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(1, None), (None, "a b"), (2, ""), (3, "a"), (3, "a")], "item_id long, text string")


def test_scores_every_row(odd_documents, no_documents):
    scored = interpolation.score_documents(odd_documents, F.col("doc_id") % 5 == 0).collect()
    assert len(scored) == odd_documents.count()
    assert {r.n_tokens for r in scored if r.doc_id == 42} == {1}  # a null text is its end alone
    assert all(r.score < 0 and r.base_score < 0 for r in scored)
    assert interpolation.score_documents(no_documents, F.lit(False)).count() == 0
    untrained = interpolation.score_documents(odd_documents, F.lit(True)).collect()
    assert {r.n_known for r in untrained} == {0}


def test_repeats_leave_other_texts_alone(odd_documents, no_documents):
    passages = chunks.repeated_passages(odd_documents)
    assert {r.doc_id for r in passages.collect()} <= {0, 40, 41, 47}
    left = chunks.without_repeats(odd_documents, passages)
    assert left.columns == odd_documents.columns and left.count() == odd_documents.count()
    assert chunks.repeated_passages(no_documents).count() == 0


def test_contamination(odd_documents, no_documents, items):
    found = {r.doc_id: r for r in contamination.find_contamination(odd_documents, items).collect()}
    assert len(found) == odd_documents.select("doc_id").distinct().count()
    assert (found[42].n_words, found[42].n_hit, found[45].n_hit, found[45]["items"]) == (0, 0, 1, ["3"])
    assert contamination.find_contamination(no_documents, items).count() == 0
    assert contamination.find_contamination(odd_documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_shards(odd_documents, no_documents):
    placed = shards.shard_documents(odd_documents, 4)
    assert set(placed.columns) == set(odd_documents.columns) | {"slot"}
    by_shard = {}
    for r in placed.collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sum(map(len, by_shard.values())) == odd_documents.count()
    assert shards.shard_documents(no_documents, 4).count() == 0


def test_secrets(odd_documents, no_documents):
    assert secrets.find_secrets(odd_documents).where("size(secrets) > 0").count() == 0
    assert secrets.find_secrets(no_documents).count() == 0


def test_near_duplicates(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[40] == 0 and groups[43] == groups[44] == groups[42] == 42
    assert simhash.near_duplicates(no_documents).count() == 0


def test_quality(odd_documents, no_documents):
    judged = {r.doc_id: r for r in quality.judge_quality(odd_documents).collect()}
    assert (judged[42].n_words, judged[42].base_failed, judged[42].kept) == (0, True, False)
    assert judged[46].word_chars == 50_000
    assert quality.judge_quality(no_documents).count() == 0


def test_languages(odd_documents, no_documents):
    found = language.identify_languages(odd_documents, F.col("text"), F.col("lang"), F.col("source"))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_documents.count()
    assert (rows[42].language, rows[44].language, rows[1].language) == ("und", "und", "en")
    assert language.identify_languages(no_documents, F.col("text"), F.col("lang"), F.col("source")).count() == 0


def test_packing(odd_documents, no_documents, tokenizer_path):
    packed = packing.pack_documents(odd_documents, tokenizer_path)
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r.n == r.tokens for r in totals if r.doc_id} == {True}
    assert {r.tokens for r in totals if r.doc_id in (42, 43)} == {1}
    assert packing.pack_documents(no_documents, tokenizer_path).count() == 0


def test_chat(spark):
    schema = "conv_id long, turn long, role string, text string, position int"
    rows = [(1, 0, None, None, 9), (1, 1, "assistant", "", 9), (1, 1, "assistant", "", 9), (2, None, "user", "hi", 9), (None, 0, "user", None, 9)]
    held = {r.conv_id: r for r in chat.read_back(chat.reply_examples(spark.createDataFrame(rows, schema))).collect()}
    assert [len(held[i].turns) for i in (1, 2, None)] == [3, 1, 1]
    assert held[1].replies == ["", ""] and held[2].replies == []
    assert chat.read_back(chat.reply_examples(spark.createDataFrame([], schema))).count() == 0
