"""Every operator gives its defined result for odd rows and for an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.llm.language import UNDETERMINED, predict_language, train_languages
from mercato.llm.mixing import take_mix
from mercato.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from mercato.llm.packing import pack_documents
from mercato.llm.repeated_lines import delete_repeated_lines
from mercato.llm.repeated_passages import repeated_passages
from mercato.llm.search import top_documents
from mercato.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents, odd_rows

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return documents(spark, odd_rows() if request.param == "odd" else [])


def test_near_duplicates(docs):
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    if groups:
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in groups if r.doc_id}
        assert found[2] == (76, 1) and found[8][1] == 7 and found[10] == (1, 9) and found[5] == (0, 5)
        kept = keep_one_per_group(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 5, 6, 7, 9, 11]


def test_mix_keeps_columns(docs):
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    assert (mixed.count() > 0) == (docs.count() > 0)


def test_repeated_lines(docs):
    shorter, deleted = delete_repeated_lines(docs)
    assert shorter.columns == [*docs.columns, deleted] and deleted not in docs.columns
    texts = {r.doc_id: r.text for r in shorter.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    if texts:
        assert texts[2] == "" and texts[5] == "" and texts[6] == " \n\t" and texts[8].endswith(" end")


def test_toxicity_without_toxic_labels(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    scored, name = score_toxicity(docs, train_toxicity(docs, labels))
    assert scored.columns == [*docs.columns, name]
    assert all(r[name].score == 0 and not r[name].passages for r in scored.collect())


def test_packing(docs):
    pieces = pack_documents(docs, TOKENIZER).collect()
    assert sum(r.piece == 0 for r in pieces) == docs.count()
    assert all(0 < r.length <= 2048 for r in pieces)


def test_language(docs):
    found = predict_language(docs, train_languages(docs)).collect()
    assert len(found) == docs.count()
    assert all(r.lang_pred == UNDETERMINED and r.score == 0 for r in found if r.doc_id in (5, 6, 11))


def test_search(docs):
    found = top_documents(docs, docs.where("doc_id = 9").select(F.col("doc_id").alias("query_id"), "text")).collect()
    assert [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == ([(1, 9), (2, 10)] if docs.count() else [])


def test_repeated_passages(docs):
    found = {(r.doc_id, r.first_word, r.words, r.copy_of) for r in repeated_passages(docs).collect()}
    assert not docs.count() or {(8, 0, 6000, 7), (2, 0, 80, 1)} <= found
