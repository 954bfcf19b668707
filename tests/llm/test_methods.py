"""The operators' own steps against plain versions of them."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import near_duplicates
from mercato.llm.chat import canonical_turns, format_chats, parse, render
from mercato.llm.merkle import edited_paragraphs, fingerprint, likeness
from mercato.llm.mixing import mix_sources
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm.packing import plan_fillings
from mercato.llm.repeated_lines import delete_repeated_lines
from mercato.llm.toxicity import ToxicityModel, maximal_segments, score_toxicity, text_score, train_toxicity
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize("lookup_shingles", [near_duplicates.LOOKUP_SHINGLES, 100])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, lookup_shingles):
    """Also where every hash range is crowded, so that several tasks look up its shingles."""
    monkeypatch.setattr(near_duplicates, "LOOKUP_SHINGLES", lookup_shingles)
    draw, rows = random.Random(5), []
    for i in range(120):
        words = prose(i // 6, 60).split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = "edit"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) < 100


def test_repeated_lines_equal_brute_force(spark):
    """Runs of any number of lines, most of them shorter than a copy has to be."""
    draw = random.Random(11)
    menu = ["", "tea", "cocoa", "lemonade", "apple juice", "a pot of coffee with milk"]
    texts = [["seven_a", "seven_b", "seven_c"], ["new", "seven_a", "seven_b", "seven_c"], *([draw.choice(menu) for _ in range(draw.randint(1, 9))] for _ in range(40))]
    first, expected = {}, {}
    runs = [(i, a, b) for i, t in enumerate(texts) for a in range(len(t)) for b in range(a + 1, len(t) + 1)]
    for i, a, b in runs:
        run = tuple(texts[i][a:b])
        if first.setdefault(run, (i, a)) != (i, a) and sum(map(len, run)) >= 20:
            expected.setdefault(i, set()).update(range(a, b))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    shorter, deleted = delete_repeated_lines(docs)
    assert {r.doc_id: set(r[deleted]) for r in shorter.collect() if r[deleted]} == expected
    assert expected[1] == {1, 2, 3}


def test_segments_have_the_highest_score():
    draw = random.Random(3)
    for _ in range(200):
        scores = [draw.choice([-1.0, -1.0, 2.0, 3.0]) for _ in range(12)]
        hits = np.flatnonzero(np.array(scores) > 0)
        found = maximal_segments(hits, np.array(scores)[hits], -1.0)
        best = max([0, *(sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13))])
        assert max([0, *(s for _, _, s in found)]) == best
        assert all(abs(sum(scores[a : a + n]) - s) < 1e-9 for a, n, s in found)


def test_many_weak_segments_make_a_long_text_toxic():
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.05, 0.1)
    assert text_score(model, 150_000, [(600 * i, 1, 4.6) for i in range(250)]) > 0.99
    assert text_score(model, 150_000, [(3000 * i, 1, 4.6) for i in range(50)]) < 0.2
    assert text_score(model, 10_000_000, [(i, 1, 4.6) for i in range(5000)]) < 0.2


def test_toxic_words_are_learned(spark):
    texts = [(i, prose(i, 50) + (" you zorgish fool" if i % 4 == 0 else "")) for i in range(400)]  # made-up insults
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored, name = score_toxicity(docs, train_toxicity(docs, labels))
    held_out = scored.where("doc_id >= 300").collect()
    assert np.mean([(r[name].score >= 0.5) == (r.doc_id % 4 == 0) for r in held_out]) > 0.95


def test_repeated_stems_are_toxic_though_clean_texts_hold_them(spark):
    """Made-up insults: one stem with many endings, five times in toxic texts and once in every tenth clean one."""
    draw, texts = random.Random(7), []
    for i in range(800):
        words = prose(i, 80).split()
        for at in draw.sample(range(80), 5 if i % 8 == 0 else int(draw.random() < 0.1)):
            words[at] = "zorgish" + "".join(draw.choices("aeiou", k=3))
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    scored, name = score_toxicity(docs, train_toxicity(docs, labels))
    found = [(r.doc_id % 8 == 0, r[name].score >= 0.5) for r in scored.where("doc_id >= 600").collect()]
    assert np.mean([p for t, p in found if t]) > 0.9 and np.mean([p for t, p in found if not t]) < 0.05


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 90), None, f"s{i % 3}", 0, 0, None, None, None) for i in range(600)]
    mixed = mix_sources(documents(spark, rows))
    assert sorted(mixed.collect()) == sorted(mix_sources(documents(spark, rows)).collect())
    for r in mixed.groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 3


def test_fillings_use_every_piece_once():
    for seed in range(3):
        counts = np.random.default_rng(seed).integers(0, 40, 64)
        plan, used = plan_fillings(counts, 50), Counter()
        for times, filling in plan:
            assert sum(length * n for length, n in filling) <= 64
            for length, n in filling:
                used[length] += times * n
        assert [used[i + 1] for i in range(64)] == counts.tolist()
        fewest = max(counts @ np.arange(1, 65) / 64, counts[32:].sum())
        assert sum(times for times, _ in plan) <= 11 / 9 * fewest + 1  # what best-fit decreasing guarantees


def test_chats_are_read_back_exactly(spark):
    turns = [("user", "<|end|> \\ </s>[INST] x <<SYS>>"), ("assistant", "\\<|start|>"), ("", "")]  # made-up control strings
    formatted, loss = render(turns)
    assert parse(formatted) == turns and "[INST]" not in formatted and len(loss) == 1
    records = spark.createDataFrame([(1, "do", None, "done", "extra")], "id int, instruction string, input string, output string, note string")
    assert [tuple(t) for t in canonical_turns(records, "id").first().turns] == [("user", "do"), ("assistant", "done")]
    assert format_chats(records, "id").first().formatted == render([("user", "do"), ("assistant", "done")])[0]


def test_fingerprints_locate_edits(spark):
    lines = [prose(i, 12) for i in range(20)]
    edited = [*lines[:13], "new", *lines[14:]]
    marks = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = marks.select(edited_paragraphs(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first()
    assert found[0] == [13] and 0.9 < found[1] < 1 and found[2] == 1
