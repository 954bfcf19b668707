"""Search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm import search
from mercato.llm.search import B, K1, top_documents
from tests.llm.corpus import prose


def best_by_brute_force(docs: dict, queries: dict, k: int) -> dict:
    counts = {i: Counter(re.findall(r"[a-z0-9]+", t.lower())) for i, t in docs.items()}
    mean = sum(sum(c.values()) for c in counts.values()) / len(docs)
    n = Counter(term for c in counts.values() for term in c)
    found = {}
    for query, text in queries.items():
        scores = Counter()
        for term, times in Counter(re.findall(r"[a-z0-9]+", text.lower())).items():
            rarity = math.log(1 + (len(docs) - n[term] + 0.5) / (n[term] + 0.5))
            for i, c in counts.items():
                if c[term]:
                    scores[i] += times * rarity * c[term] * (K1 + 1) / (c[term] + K1 * (1 - B + B * sum(c.values()) / mean))
        found[query] = sorted(((round(s, 6), i) for i, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k]
    return found


@pytest.mark.parametrize("postings", [search.SHARD_POSTINGS, 2000])
def test_search_equals_brute_force(spark, monkeypatch, postings):
    """In one shard and in many, with copies of texts, very common and very rare words."""
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    draw = random.Random(2)
    words = prose(3, 800).split()
    texts = {i: " ".join(words[int(800 * draw.random() ** 3)] for _ in range(draw.randint(1, 120))) for i in range(700)}
    texts |= {700 + i: texts[i % 3] for i in range(40)}
    queries = {i: t for i, t in texts.items() if i % 20 == 0} | {-1: "nowhere", -2: words[0] + " " + words[0].upper()}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    found = {}
    for r in top_documents(frame(texts, "doc_id"), frame(queries, "query_id"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((round(r.score, 6), r.doc_id))
    assert found == {q: f for q, f in best_by_brute_force(texts, queries, 7).items() if f}


def test_held_queries_keep_little():
    """A task holds many queries while it searches, so they keep no more than what a search reads."""
    texts = [prose(i, 400) for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(50), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    text, terms, counts = search._term_counts(batch)
    row = search._shard(0, list(range(50)), [(text.astype(np.int32), terms, counts.astype(np.int32))]).to_pylist()[0]
    queries = search.Queries(row, np.zeros(0, np.int64), np.zeros(0, np.int64), 50, 10)
    kept = sum(x.nbytes for x in vars(queries).values() if isinstance(x, np.ndarray))
    assert kept <= 8 * len(terms) + 16 * len(queries.terms) + 21 * 51


def test_shards_keep_little():
    """Adding up lists and scoring texts in full take no more than 20 bytes a posting."""
    draw, words = random.Random(5), prose(1, 300).split()
    texts = [" ".join(draw.sample(words, 200)) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    text, terms, counts = search._term_counts(batch)
    row = search._shard(0, list(range(200)), [(text.astype(np.int32), terms, counts.astype(np.int32))]).to_pylist()[0]
    shard = search.Shard(row, 200.0)
    kept = sum(x.nbytes for name, x in vars(shard).items() if isinstance(x, np.ndarray) and name not in ("table", "bounds"))
    assert kept <= 20 * len(terms) + 40 * len(shard.terms) + 24 * 201


def test_common_words_are_added_up_for_many_queries_at_once(monkeypatch):
    """Posting lists of words that most texts have are never added up for a single query."""
    draw = random.Random(4)
    words = [f"word{i}" for i in range(12)]
    texts = [" ".join(draw.choices(words, k=9)) for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    text, terms, counts = search._term_counts(batch)
    row = search._shard(0, list(range(300)), [(text.astype(np.int32), terms, counts.astype(np.int32))]).to_pylist()[0]
    single, scores = [], search.Shard._scores
    monkeypatch.setattr(search.Shard, "_scores", lambda self, terms, weights: single.append(len(terms)) or scores(self, terms, weights))
    known = np.unique(terms)
    queries = search.Queries(row, known, np.bincount(np.searchsorted(known, terms)), 300, 5)
    queries.ask(search.Shard(row, 9.0))
    assert single and not any(single)
    assert queries.found().num_rows == 300 * 5
