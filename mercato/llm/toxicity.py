"""Toxic passages: maximum-scoring segments over word log-odds.

Training compares toxic with clean texts by their tokens: words and, as insults
are inflected, the first letters of words.  How many texts hold a token decides
whether it is significant, so that a word repeated in a single text isn't.  How
often it is used gives its score, so that an insult which clean texts hold now
and then still counts where it is repeated.  Dirichlet priors in proportion to
each token's overall frequency steady the log-odds: a strong one while tokens are
chosen, so that rare ones have to prove themselves, and a weak one for scores.
Tokens with high scores that are significant, next to the clearest token too,
form the lexicon.  A word has the score of its best token; words without any
share one slightly negative score.

Scoring runs once over a text and finds every maximal-scoring segment.  As the
scores are log-likelihood ratios, the number of segments of score S or more in
a clean text of n words is about ``rate * n * exp(-S)`` (extreme-value theory
for local scores), where ``rate`` is the number of lexicon tokens per word of toxic texts.
The chance of the observed segments in clean text, weighed against the share of
toxic texts, gives the score of the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import free_name
from mercato.llm.wordhash import NOT_LETTER, Words, find_words, small_batches

#: Labelled texts to learn from, at most; the model needs no more, and the bound lets their ids be broadcast.
TRAINING_TEXTS = 20_000
#: Bytes of the word beginnings that count as tokens, besides whole words.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Weights of the priors for choosing and for scoring tokens, as shares of all tokens counted.
CHOICE_PRIOR, SCORE_PRIOR = 0.1, 0.01
#: Standard errors by which a lexicon token's log-odds exceed zero, at least and as a share of the largest.
LEAST_Z, LEAST_SHARE = 3.5, 0.25
#: Smallest log-odds in the lexicon: used 20 times as often in toxic texts.
LEAST_SCORE = 3.0
#: Largest number of lexicon tokens, by significance.
LEXICON = 10_000

COUNTS = ("toxic", "clean", "toxic_uses", "clean_uses", "toxic_words")
PASSAGES = "array<struct<first_word:int,words:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon token hashes in ascending order, their scores, and what calibration needs."""

    hashes: np.ndarray
    scores: np.ndarray
    other: float
    rate: float
    prior: float

    def best(self, found: Words) -> np.ndarray:
        """Each word's highest token score; 0 for words without a lexicon token."""
        best = np.zeros(len(found.starts))
        for tokens in _tokens(found) if len(self.hashes) else []:
            at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
            np.maximum(best, np.where(self.hashes[at] == tokens, self.scores[at], 0.0), out=best)
        return best


def _tokens(found: Words) -> list[np.ndarray]:
    """Hashes of every word's tokens, one array for each kind."""
    return [found.hashes(), *(found.hashes(n) for n in BEGINNINGS)]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold a token, its uses, and its uses as a whole word."""
    for batch in small_batches(batches, "text"):
        found = find_words(batch.column("text"), NOT_LETTER)
        words, *beginnings = _tokens(found)
        new = np.concatenate([np.ones(len(words), bool), *(b != words for b in beginnings)])  # a short word is its own beginning
        text = np.tile(found.text, 1 + len(beginnings))[new]
        values, at = np.unique(np.concatenate([words, *beginnings])[new], return_inverse=True)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        held, holder = np.divmod(np.unique(at * batch.num_rows + text), batch.num_rows)

        def count(tokens: np.ndarray, weights: np.ndarray, n: int = len(values)) -> np.ndarray:
            return np.bincount(tokens, weights, n).astype(np.int64)

        columns = {
            "toxic": count(held, toxic[holder]),
            "clean": count(held, 1 - toxic[holder]),
            "toxic_uses": count(at, toxic[text]),
            "clean_uses": count(at, 1 - toxic[text]),
            "toxic_words": count(at[: len(words)], toxic[found.text]),
        }
        yield pa.RecordBatch.from_pydict({"token": values.view(np.int64), **columns})


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks 1 or 0.

    An id labelled twice counts as toxic if any label says so.  Null ids, texts
    and labels are skipped.  Without toxic or without clean words the lexicon
    is empty and every text scores the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where("text is not null")
    counts = (
        texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
        .mapInArrow(_count_tokens, "token long, " + ", ".join(f"{c} long" for c in COUNTS))
        .groupBy("token").agg(*(F.sum(c).alias(c) for c in COUNTS))
    )
    share = chosen.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    total = counts.agg(*(F.sum(c).alias(c) for c in COUNTS)).first()
    if not total["toxic"] or not total["clean"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, share)

    def log_odds(prior: float, toxic: str, clean: str):
        weight, own = prior * (total[toxic] + total[clean]), prior * (F.col(toxic) + F.col(clean))
        bad, good = F.col(toxic) + own, F.col(clean) + own
        return F.log(bad / (total[toxic] + weight)) - F.log(good / (total[clean] + weight)), F.sqrt(1 / bad + 1 / good)

    odds, error = log_odds(CHOICE_PRIOR, "toxic", "clean")
    ranked = counts.select("token", "toxic_uses", (odds / error).alias("z"), log_odds(SCORE_PRIOR, "toxic_uses", "clean_uses")[0].alias("score"))
    lexicon = ranked.where((F.col("z") >= LEAST_Z) & (F.col("score") >= LEAST_SCORE)).orderBy(F.desc("z"), "token").limit(LEXICON).toPandas()
    lexicon = lexicon[lexicon["z"] >= LEAST_SHARE * lexicon["z"].max()]
    hashes = lexicon["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    rate = min(float(lexicon["toxic_uses"].sum()) / total["toxic_words"], 0.5)
    return ToxicityModel(hashes[order], lexicon["score"].to_numpy(float)[order], math.log1p(-rate), rate, share)


def maximal_segments(places: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """(first word, words, score) of all maximal-scoring segments, in one pass.

    ``places`` are the positions of positive words; each word between them adds
    ``other``, which isn't positive.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sums of all scores before and up to the end
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += other * (place - last - 1)
        start, end, before, after = place, place + 1, total, total + score
        total, last = after, place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, before, after))
    return [(start, end - start, after - before) for start, end, before, after in found]


def chance_of(least: int, expected: float) -> float:
    """Chance that a Poisson variable with mean ``expected`` is ``least``, one or more, or greater."""
    if expected <= 0:
        return 0.0
    above = least > expected
    k = least if above else least - 1
    log_term = k * math.log(expected) - expected - math.lgamma(k + 1)
    total = term = 1.0
    while term > 1e-16 * total and (above or k > 0):
        k, term = (k + 1, term * expected / (k + 1)) if above else (k - 1, term * k / expected)
        total += term
    tail = math.exp(log_term + math.log(total))
    return tail if above else 1.0 - tail


def text_score(model: ToxicityModel, n_words: int, segments: list[tuple[int, int, float]]) -> float:
    """Probability that a text with these segments is toxic."""
    chance = 1.0
    for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        chance = min(chance, max(chance_of(r, model.rate * n_words * math.exp(-score)), 1e-12))
        if chance == 1e-12:
            break
    return model.prior / (model.prior + (1 - model.prior) * chance) if model.prior else 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str | None = None) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a struct of ``score`` and ``passages``.

    The column is called ``toxicity``, with underscores added if ``docs`` has
    one.  A null or empty text has no passages and scores the share of toxic
    labels.  Texts are read whole; equal texts score the same.
    """
    name = name or free_name(docs, "toxicity")
    work, names = free_name(docs, "text"), [*docs.columns, name]
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())])))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, work):
            found = find_words(batch.column(work), NOT_LETTER)
            cuts = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            best = model.best(found)
            hits = np.flatnonzero(best)
            spans = np.searchsorted(hits, cuts)
            out = []
            for i in range(batch.num_rows):
                own = hits[spans[i] : spans[i + 1]]
                segments = maximal_segments(own - cuts[i], best[own], model.other) if len(own) else []
                passages = [{"first_word": a, "words": n, "score": s} for a, n, s in segments]
                out.append({"score": text_score(model, int(cuts[i + 1] - cuts[i]), segments), "passages": passages})
            kept = [c for k, c in enumerate(batch.columns) if k != batch.num_columns - 1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(out, kind)], names=names)

    quoted = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    source = docs.withColumn(work, F.col(text).cast("string"))
    return source.mapInArrow(score, f"{quoted}, `{name}` struct<score:double,passages:{PASSAGES}>"), name
