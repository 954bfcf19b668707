"""Exact BM25 top-k search with an inverted index in shards.

Documents are indexed in shards of bounded size, and so are the queries.  A task
holds some blocks of queries and reads one shard after another.  What a query has
found so far sets the score that a document must reach, in later shards too.

Within a shard the search follows block-max WAND, for many queries at once.  Short
posting lists are added up first.  The largest impacts within a block of documents
bound what the long lists can add there, and a block is left out for the queries
whose needed score it can't reach.  For the others a matrix product adds the long
lists to the block's documents.  Documents that then reach the needed score, but for
rounding, are scored in full.  All
shards use the statistics of the whole corpus, so merging their results gives the
exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch
from mercato.llm.wordhash import NOT_ALNUM, find_words, small_batches

K1, B = 1.2, 0.75
SHARD_POSTINGS = 1 << 22
#: A list is long if one of so many documents is in it.
LONG = 16
#: Documents that share one bound.
BLOCK = 64
#: Queries that are asked at once, at most, and the scores that they hold meanwhile.
ASKED, SCORES = 256, 1 << 22
#: Characters of the queries in one block, about; blocks that a task holds.  Small blocks, as reading one takes several times the room that it keeps.
QUERY_CHARS, QUERY_BLOCKS = 1 << 24, 16
#: Shards that a task reads, about, once there are more tasks than cores.
TASK_SHARDS = 64

_SHARD = "shard long, ids array<long>, lengths binary, terms binary, starts binary, documents binary, counts binary"


def _term_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, count) of the distinct terms of every text, by text."""
    found = find_words(batch.column("text"), NOT_ALNUM)
    terms = found.hashes().view(np.int64)
    order = np.lexsort((terms, found.text))
    text, terms = found.text[order], terms[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])[: len(text)])
    return text[first], terms[first], np.diff(np.append(first, len(text)))


def _packed(values: np.ndarray) -> bytes:
    """An array, compressed, with its size in front."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), "zstd"), kind)


def _build_shards(most: int):
    """Index texts in shards that end once they have ``most`` postings."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, ids, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in small_batches(batches, "text"):
            text, terms, counts = _term_counts(batch)
            held.append(((text + len(ids)).astype(np.int32), terms, counts.astype(np.int32)))
            ids += batch.column("doc_id").to_pylist()
            size += len(terms)
            if size >= most:
                yield _shard(shard, ids, held)
                shard, held, ids, size = shard + 1, [], [], 0
        if ids:
            yield _shard(shard, ids, held)

    return build


def _shard(shard: int, ids: list, held: list[tuple]) -> pa.RecordBatch:
    text, terms, counts = (np.concatenate([x[k] for x in held]) for k in range(3))
    order = np.argsort(terms, kind="stable")
    values, starts = np.unique(terms[order], return_index=True)
    columns = [np.bincount(text, counts, len(ids)).astype(np.int32), values, np.append(starts, len(terms)).astype(np.int32), text[order], counts[order]]
    return pa.RecordBatch.from_arrays(
        [pa.array([shard]), pa.array([ids], pa.list_(pa.int64())), *(pa.array([_packed(c)], pa.binary()) for c in columns)],
        names=["shard", "ids", "lengths", "terms", "starts", "documents", "counts"],
    )


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, term, n): in how many texts of a shard a term occurs."""
    for batch in batches:
        for shard, terms, starts in zip(*(batch.column(c).to_pylist() for c in ("shard", "terms", "starts")), strict=True):
            terms, n = _unpacked(terms, np.int64), np.diff(_unpacked(starts, np.int32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), shard)), pa.array(terms), pa.array(n)], names=["shard", "term", "n"])


class _Postings:
    """The posting lists of a shard, and the same postings by text."""

    def __init__(self, row: dict):
        self.lengths, self.starts, self.documents, self.counts = (_unpacked(row[c], np.int32) for c in ("lengths", "starts", "documents", "counts"))
        self.terms, self.sizes = _unpacked(row["terms"], np.int64), np.diff(self.starts)
        self.known = np.array([i is not None for i in row["ids"]], bool)
        self.ids = np.array([i or 0 for i in row["ids"]], np.int64)
        self.by_text = np.argsort(self.documents, kind="stable")
        self.text_starts = np.append(0, np.cumsum(np.bincount(self.documents, minlength=len(self.ids))))
        self.text_terms = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.sizes)[self.by_text]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several stretches of an array, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Queries(_Postings):
    """A block of queries, the rarity of their terms, and the k best documents that each has found."""

    def __init__(self, row: dict, found: np.ndarray, counts: np.ndarray, total: int, k: int):
        """``found`` are the terms that occur in ``counts`` of the ``total`` documents."""
        super().__init__(row)
        n = np.zeros(len(self.terms))
        n[np.searchsorted(self.terms, found)] = counts
        self.rarity = np.where(n > 0, np.log(1 + (total - n + 0.5) / (n + 0.5)), 0.0)
        self.times = self.counts[self.by_text]
        # Queries are read by text only, and a task holds many of them while it searches.
        del self.documents, self.counts, self.starts, self.sizes, self.by_text
        self.k, self.best = k, {}

    def ask(self, shard: Shard) -> None:
        """Search one more shard."""
        if not len(self.terms) or not len(shard.terms):
            return
        at = np.minimum(np.searchsorted(shard.terms, self.terms), len(shard.terms) - 1)
        at = np.where(shard.terms[at] == self.terms, at, -1)
        together = min(ASKED, max(SCORES // (shard.blocks * BLOCK), 1))
        for first in range(0, len(self.ids), together):
            asked = {}
            for query in range(first, min(first + together, len(self.ids))):
                own = slice(self.text_starts[query], self.text_starts[query + 1])
                terms = self.text_terms[own]
                weights, terms = self.rarity[terms] * self.times[own], at[terms]
                shared = terms >= 0
                if shared.any():
                    asked[query] = terms[shared], weights[shared]
            if asked:
                least = np.array([self._least(query) for query in asked])
                for query, found in zip(asked, shard.top(list(asked.values()), self.k, least), strict=True):
                    self._keep(query, *found, shard)

    def _least(self, query: int) -> float:
        """The score that a document needs to be among the best."""
        best = self.best.get(query)
        return best[0][-1] if best and len(best[0]) == self.k else 0.0

    def _keep(self, query: int, documents: np.ndarray, scores: np.ndarray, shard: Shard) -> None:
        if not len(documents):
            return
        found = scores, shard.known[documents], shard.ids[documents]
        if query in self.best:
            found = tuple(np.concatenate(x) for x in zip(self.best[query], found, strict=True))
        first = np.lexsort((found[2], ~found[1], -found[0]))[: self.k]
        self.best[query] = tuple(x[first] for x in found)

    def found(self) -> pa.RecordBatch:
        """(query_id, doc_id, score) of the best documents so far."""
        query = np.repeat(np.array(list(self.best), np.int64), [len(x[0]) for x in self.best.values()])
        scores, known, ids = (np.concatenate([np.zeros(0, t), *(x[c] for x in self.best.values())]) for c, t in enumerate((float, bool, np.int64)))
        columns = [pa.array(self.ids[query], mask=~self.known[query]), pa.array(ids, mask=~known), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "doc_id", "score"])


class Shard(_Postings):
    """The postings of some documents, with impacts: what a term adds to a document's score at weight 1."""

    def __init__(self, row: dict, mean_length: float):
        super().__init__(row)
        self.impacts = self.counts * (K1 + 1) / (self.counts + K1 * (1 - B + B * self.lengths[self.documents] / mean_length))
        self.text_impacts = self.impacts[self.by_text]
        del self.counts, self.by_text, self.lengths
        self.blocks = -(-len(self.ids) // BLOCK)
        # Only long lists are in the table by document, so that it takes a bounded multiple of their room.
        long = np.flatnonzero(self.sizes * LONG > len(self.ids))
        self.column = np.full(len(self.terms), -1)
        self.column[long] = np.arange(len(long))
        self.table = np.zeros((self.blocks * BLOCK, len(long)), np.float32)
        places = _places(self.starts[long], self.sizes[long])
        self.table[self.documents[places], np.repeat(np.arange(len(long)), self.sizes[long])] = self.impacts[places]
        self.table = self.table.reshape(self.blocks, BLOCK, len(long))
        self.bounds = self.table.max(1)
        # A posting's document and impact lie side by side, so that adding up a list reads one place for both.
        self.postings = np.stack([self.documents, self.impacts.astype(np.float32).view(np.int32)], 1).view(np.int64)[:, 0]
        del self.documents, self.impacts
        #: The weights of the terms of the query whose documents are being scored, else zeros.
        self.weights = np.zeros(len(self.terms))

    def _scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every document's score from some posting lists, a row for each block."""
        sizes = self.sizes[terms]
        found = self.postings[_places(self.starts[terms], sizes)]
        added = found.view(np.float32)[1::2] * np.repeat(weights, sizes)
        return np.bincount(found & 0xFFFFFFFF, added, self.blocks * BLOCK).astype(float, copy=False).reshape(-1, BLOCK)

    def _full_scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        texts = [slice(*text) for text in zip(self.text_starts[documents].tolist(), self.text_starts[documents + 1].tolist(), strict=True)]
        self.weights[terms] = weights
        added = np.concatenate([self.text_impacts[text] * self.weights.take(self.text_terms[text]) for text in texts])
        self.weights[terms] = 0.0
        return np.bincount(np.repeat(np.arange(len(texts)), [text.stop - text.start for text in texts]), added, len(texts))

    def top(self, asked: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (terms, weights), documents that may be among its k best and reach its score ``least``, and their scores.

        None that does is missing; ties of the last are included.
        """
        scores = np.empty((len(asked), self.blocks, BLOCK), np.float32)
        long = np.zeros((len(asked), self.table.shape[2]), np.float32)
        for query, (terms, weights) in enumerate(asked):
            column = self.column[terms]
            short = column < 0
            long[query, column[~short]] = weights[~short]
            scores[query] = self._scores(terms[short], weights[short])
        best = scores.max(2)
        if self.blocks >= k:
            least = np.maximum(least, np.partition(best, -k, axis=1)[:, -k])
        # Single-precision sums of so many impacts differ from exact ones by less than this factor.
        nearly = max(1 - (long.shape[1] + 8) * 2.0**-22, 0.0)
        least = least * nearly
        reach = best + long @ self.bounds.T
        needed = (reach > 0) & (reach >= least[:, None])
        for block in np.flatnonzero(needed.any(0)):
            some = np.flatnonzero(needed[:, block])
            if 2 * len(some) > len(asked):  # Picking out so many queries takes longer than adding the lists for all.
                some = slice(None)
            scores[some, block] += long[some] @ self.table[block].T
        for (terms, weights), near, enough in zip(asked, scores.reshape(len(asked), -1), least, strict=True):
            documents = np.flatnonzero(near >= enough if enough > 0 else near)
            if len(documents) > k:
                near = near[documents]
                documents = documents[near >= np.partition(near, -k)[-k] * nearly]
            yield documents, self._full_scores(documents, terms, weights) if len(documents) else np.zeros(0)


def _search(k: int, total: int, mean_length: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.drop_columns(["found", "n"]).slice(i, 1).to_pylist()[0]
                if row["cell"] != cell:
                    yield from (queries.found() for queries in held)
                    cell, held = row["cell"], []
                found, n = batch.column("found")[i].values, batch.column("n")[i].values
                if found is not None:
                    held.append(Queries(row, found.to_numpy(), n.to_numpy(), total, k))
                elif held:
                    shard = Shard(row, mean_length)
                    for queries in held:
                        queries.ask(shard)
                    del shard
        yield from (queries.found() for queries in held)

    return search


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best of ``docs`` (doc_id, text) for each of ``queries`` (query_id, text).

    Ids are integers, and those of queries differ.  Terms are runs of letters and
    digits, lower-cased in A-Z; a term counts as often as the query repeats it.
    Texts are read whole.  Equal scores rank by id, null last.  Documents without a
    term of the query aren't found, so a query can have fewer than k rows, and a
    null text finds nothing.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    shards = scratch.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_build_shards(SHARD_POSTINGS), _SHARD), "shards")
    total, words, made = (x or 0 for x in shards.select(F.size("ids").alias("n"), "lengths").mapInArrow(_lengths, "n long, words long").agg(F.sum("n"), F.sum("words"), F.count("n")).first())
    asked = queries.select(F.col("query_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    blocks = scratch.save(asked.repartition(parts).mapInArrow(_build_shards(4 * SHARD_POSTINGS), _SHARD), "queries")
    count = lambda table: table.select("shard", "terms", "starts").mapInArrow(_frequencies, "shard long, term long, n long")
    frequencies = count(shards).groupBy("term").agg(F.sum("n").alias("n"))
    known = count(blocks).select("shard", "term").join(frequencies, "term").groupBy("shard").agg(F.collect_list(F.struct("term", "n")).alias("known"))
    blocks = scratch.save(blocks.join(known, "shard").select(*blocks.columns, F.col("known.term").alias("found"), F.col("known.n").alias("n")), "blocks")
    # A cell is a group of query blocks with a set of shards: each shard goes to every group, each block to every set.
    groups = -(-parts // QUERY_BLOCKS)
    sets = max(-(-spark.sparkContext.defaultParallelism // groups), -(-made // TASK_SHARDS))
    part = F.shiftright("shard", 32)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_blocks = blocks.withColumn("set", every(sets)).withColumn("group", F.pmod(part, F.lit(groups)))
    of_shards = shards.withColumn("group", every(groups)).withColumn("set", F.pmod(part + F.col("shard").bitwiseAND(0xFFFFFFFF), F.lit(sets)))
    cells = of_blocks.unionByName(of_shards, allowMissingColumns=True).withColumn("cell", (F.col("group") * sets + F.col("set")).cast("int")).drop("group", "set")
    cells = cells.repartitionById(groups * sets, F.col("cell")).sortWithinPartitions("cell", F.col("found").isNull(), "shard")
    found = cells.mapInArrow(_search(k, total, words / max(total, 1) or 1.0), "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [int(_unpacked(x, np.int32).sum()) for x in batch.column("lengths").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("n").cast(pa.int64()), pa.array(words, pa.int64())], names=["n", "words"])
