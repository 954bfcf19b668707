"""Best-fit packing of tokenized documents into training sequences.

Only lengths matter for packing, so the work is planned on their histogram,
which has one entry per possible length.  Its configuration linear program
(which fillings of a sequence to use, and how often, to cover all lengths) is
solved by multiplicative weights: a knapsack dynamic program finds the filling
with the highest total price, and the lengths it covers become cheaper.  The
solution is rounded down, and best-fit fillings take what is left.  Each piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch
from mercato.llm.wordhash import small_batches

SEQUENCE = 2048
END = 0
#: Fillings priced for the linear program.
PRICINGS = 300
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000

Filling = tuple[int, list[tuple[int, int]]]  # how often, and (length, pieces of it) from the start


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Holds for tokenizers whose tokens never span white space and that drop it.
    New words are encoded together, parted by a word that is a single token.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.mark, self.mark_id = next((mark.encode(), ids[0]) for mark in "|~^=#" if len(ids := self._ids(mark)) == 1)
        self.any_case = self._lowers(json.loads(definition).get("normalizer"))

    @classmethod
    def _lowers(cls, normalizer: dict | None) -> bool:
        """Whether the tokenizer lowers its input, so that A-Z can be lowered before words are compared."""
        return bool(normalizer) and (normalizer["type"] == "Lowercase" or any(map(cls._lowers, normalizer.get("normalizers", []))))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        alone = [word for word in words if self.mark in word]
        for word in alone:
            self.known[word] = np.array(self._ids(word.decode()), "<u4").tobytes()
        together = [word for word in words if self.mark not in word] if alone else words
        if together:
            ids = np.array(self._ids((b" " + self.mark + b" ").join(together).decode()), "<u4")
            ends = [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(together, ends, strict=True):
                self.known[word] = data[start:end]
                start = end + 4

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [(t.lower() if self.any_case else t).split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(list(set(chain.from_iterable(split)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder, which keeps what it remembers between tasks."""
    return WordEncoder(definition)


_PIECES = {"doc_id": None, "part": pa.int32(), "nth": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def _cut(definition: str, sequence: int, end: int):
    """Texts to pieces, each numbered among the task's pieces of its length."""
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _encoder(definition), TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches, "text"):
            rows, out = [], []
            for i, ids in enumerate(encoder.encode(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())):
                ids += last
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    own = ids[start : start + 4 * sequence]
                    length = len(own) // 4
                    rows.append(i)
                    out.append((part, seen[length], piece, start // 4, length, zlib.crc32(own)))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), list(_PIECES.values())[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], names=list(_PIECES))

    return cut


def _best_filling(prices: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths with the highest total price that fits; ``prices[n - 1]`` is for length n."""
    best, used = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        totals = prices[:room] + best[room - 1 :: -1][:room]
        used[room] = np.argmax(totals) + 1
        best[room] = totals[used[room] - 1]
    filling = Counter()
    while capacity > 0 and best[capacity] > 0:
        filling[int(used[capacity])] += 1
        capacity -= used[capacity]
    return filling


def _linear_program(counts: np.ndarray, pricings: int) -> list[tuple[float, Counter]]:
    """Fillings and how often to use each, as fractions, to cover about ``counts``."""
    capacity = len(counts)
    lengths = np.arange(1, capacity + 1)
    sequences = counts @ lengths / capacity
    weights, found = np.where(counts > 0, lengths / capacity, 0.0), Counter()
    for _ in range(pricings):
        filling = _best_filling(weights, capacity)
        found[tuple(sorted(filling.items()))] += 1
        for length, n in filling.items():
            weights[length - 1] *= np.exp(-min(1.0, 0.05 * n * sequences / max(1, counts[length - 1]) / 10))
    return [(sequences * n / pricings, Counter(dict(filling))) for filling, n in found.most_common()]


def plan_fillings(counts: np.ndarray, pricings: int = PRICINGS) -> list[Filling]:
    """Fillings of sequences that use up ``counts`` (of lengths 1, 2, ...) exactly.

    The rounded linear program gives way to best-fit fillings alone if those need fewer sequences.
    """
    program = _linear_program(counts, pricings) if counts.sum() > len(counts) else []
    return min((_round(counts, program), _round(counts, [])), key=lambda plan: sum(times for times, _ in plan))


def _round(counts: np.ndarray, program: list[tuple[float, Counter]]) -> list[Filling]:
    """Use the fillings of ``program`` a whole number of times, and best-fit ones for what is left."""
    left, plan = counts.astype(np.int64), []

    def use(filling: Counter, most: int) -> None:
        times = min([most, *(int(left[length - 1]) // n for length, n in filling.items())])
        if times > 0:
            plan.append((times, sorted(filling.items(), reverse=True)))
            for length, n in filling.items():
                left[length - 1] -= times * n

    for times, filling in program:
        use(filling, int(times))
    while left.any():
        filling, room = Counter(), len(left)
        while room > 0 and len(open_ := np.flatnonzero(left[:room])):
            length = int(next((n for n in open_[::-1] if left[n] > filling[n + 1]), -1)) + 1
            if not length:
                break
            fits = min(room // length, int(left[length - 1]) - filling[length])
            fits = 1 if not filling else fits
            filling[length] += fits
            room -= fits * length
        use(filling, int(left.sum()))
    return plan


def _places(plan: list[Filling]) -> np.ndarray:
    """One row per filling and length: (length, first rank, first sequence, pieces in a sequence, offset), sorted."""
    ranks, sequence, rows = Counter(), 0, []
    for times, filling in plan:
        offset = 0
        for length, n in filling:
            rows.append((length, ranks[length], sequence, n, offset))
            ranks[length] += times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    ``tokenizer`` is the path of a definition file for the ``tokenizers``
    library, whose tokens don't span white space.  A document is its ids and
    ``end``; a null or empty text is ``end`` alone.  Only documents longer than
    ``sequence`` are cut.  Repeated ids are packed as often as they come; other
    columns of ``docs`` are not read.
    """
    scratch, definition = Scratch(docs.sparkSession), Path(tokenizer).read_text()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, part int, nth long, piece int, start long, length long, ids_crc32 long"
    pieces = scratch.save(source.mapInArrow(_cut(definition, sequence, end), schema), "pieces")
    tasks = scratch.save(pieces.groupBy("part", "length").agg(F.count("nth").alias("n")), "lengths")
    counts = np.zeros(sequence, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("n")).collect():
        counts[length - 1] = n
    places = _places(plan_fillings(counts))
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = places[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + nth // run[:, 3]), pa.array(run[:, 4] + nth % run[:, 3] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = tasks.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["part", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
