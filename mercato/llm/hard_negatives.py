"""Hard negatives for contrastive training, found by pruning on single coordinates.

For each anchor, the nearest vectors of its own label are its positives.  Hard
negatives are the nearest vectors of other labels that are not too near: their
score must lie within a share of the positive's score.

Anchors are taken in blocks of bounded size, and every task compares one block
with its own part of the vectors.  Vectors are stored by length, so that a task
reads buckets of like length.  In a bucket, the score that an anchor still needs
bounds the angle to it, and so the values that a vector may have in the anchor's
largest coordinates.  Sorted lists of each coordinate's values tell how many
vectors are left.  Where few are, only those are scored; else the whole bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch

#: Anchors of one block, about: a block is held by the driver and sent to every task.
ANCHORS = 8192
#: Anchors scored together against a bucket.
TOGETHER = 256
#: Coordinates of an anchor, the largest first, whose feasible ranges are intersected.
FOCUS = 4
#: A bucket is scored whole unless some range leaves less than this share of it.
SELECTIVE = 0.25

MATCH = "anchor long, slot int, id long, score long"


def whole_components(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))


@dataclass(frozen=True)
class Bucket:
    """Vectors of like length with, for each coordinate of their directions, the sorted values and whose they are."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int) -> Bucket:
        """``width`` is the longest vector's number of components; those that a shorter one lacks are 0."""
        lists = batch.column("vector")
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        vectors = np.zeros((len(sizes), width), np.int64)
        vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        ids, labels = (batch.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
        return cls(ids, labels, vectors, np.sqrt((vectors.astype(float) ** 2).sum(axis=1)))

    @property
    def directions(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1e-300)[:, None]


@dataclass(frozen=True)
class Block:
    """Anchors, and per anchor some slots: each wants the ``most`` best scores from ``low`` to ``high``."""

    anchors: Bucket
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products: in floating point, which is faster, while all sums stay below 2^53."""
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def feasible_pairs(block: Block, low: np.ndarray, bucket: Bucket) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchors, rows, scores) that hold every pair whose score reaches ``low``, the anchor's lowest wanted score."""
    anchors, size = block.anchors, len(bucket.ids)
    longest = bucket.lengths.max()
    reach = anchors.lengths * longest
    cosine = np.where(low > 0, low / np.maximum(reach, 1e-300), -1.0)
    alive = np.flatnonzero(cosine <= 1 + 1e-9)
    if not len(alive):
        return
    directions, own = bucket.directions, anchors.directions[alive]
    order = np.argsort(directions, axis=0)
    values = np.take_along_axis(directions, order, axis=0)
    focus = np.argsort(-np.abs(own), axis=1)[:, :FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(own, focus, axis=1), -1, 1))
    spread = np.arccos(np.clip(cosine[alive], -1, 1))[:, None]
    least, greatest = np.cos(np.minimum(np.pi, angle + spread)) - 1e-9, np.cos(np.maximum(0, angle - spread)) + 1e-9
    first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
    for coordinate in np.unique(focus):
        at = focus == coordinate
        first[at] = np.searchsorted(values[:, coordinate], least[at], "left")
        last[at] = np.searchsorted(values[:, coordinate], greatest[at], "right")
    shortest = np.argmin(last - first, axis=1)
    few = (last - first)[np.arange(len(alive)), shortest] < SELECTIVE * size
    for k in np.flatnonzero(few):
        rows = order[first[k, shortest[k]] : last[k, shortest[k]], focus[k, shortest[k]]]
        inside = directions[rows[:, None], focus[k]]
        rows = rows[((inside >= least[k]) & (inside <= greatest[k])).all(axis=1)]
        yield np.full(len(rows), alive[k]), rows, products(bucket.vectors[rows], anchors.vectors[alive[k], None], reach[alive[k]])[:, 0]
    rest = alive[~few]
    for start in range(0, len(rest), TOGETHER):
        some = rest[start : start + TOGETHER]
        scores = products(anchors.vectors[some], bucket.vectors, reach[some].max())
        a, rows = np.nonzero(scores >= low[some, None])
        yield some[a], rows, scores[a, rows]


def best_matches(block: Block, buckets: Iterator[Bucket]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, slot, id, score) of the best matches; equal scores go by id.

    The worst of a full slot's scores becomes the least that it still wants.
    """
    slots = block.low.shape[1]
    low, kept = block.low.copy(), np.zeros((3, 0), np.int64)
    for bucket in buckets:
        found = [kept]
        for anchor, row, score in feasible_pairs(block, low.min(axis=1), bucket):
            fits = (block.anchors.labels[anchor] == bucket.labels[row]) == block.same_label
            fits &= block.anchors.ids[anchor] != bucket.ids[row]
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for slot in range(slots):
                fits = (score >= low[anchor, slot]) & (score <= block.high[anchor, slot])
                found.append(np.stack([anchor[fits] * slots + slot, score[fits], bucket.ids[row[fits]]]))
        kept = np.concatenate(found, axis=1)
        kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
        place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
        full = kept[:, place == block.most - 1]
        low[full[0] // slots, full[0] % slots] = np.maximum(low[full[0] // slots, full[0] % slots], full[1])
        kept = kept[:, place < block.most]
    return kept[0] // slots, kept[0] % slots, kept[2], kept[1]


def scan(rows: DataFrame, block: Block, width: int) -> DataFrame:
    """The best matches of a block of anchors among all rows, by (anchor, slot); ``rank`` counts from 1."""
    # The anchors themselves are rows too: their matches among each other bound what others must reach.
    anchor, slot, _, score = best_matches(block, iter([block.anchors]))
    place = np.arange(len(anchor)) - np.searchsorted(anchor * block.low.shape[1] + slot, anchor * block.low.shape[1] + slot)
    full = place == block.most - 1
    low = block.low.copy()
    low[anchor[full], slot[full]] = np.maximum(low[anchor[full], slot[full]], score[full])
    shared = rows.sparkSession.sparkContext.broadcast(replace(block, low=low))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        anchor, slot, ident, score = best_matches(block, (Bucket.of(b, width) for b in batches if b.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.anchors.ids[anchor], slot.astype(np.int32), ident, score)], ["anchor", "slot", "id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(run, MATCH)
    first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= block.most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchor`` selects.

    ``vectors`` has id, label and embedding.  Rows with a null in one of them, or
    with a component that is null or not finite, take no part.  Components
    count as whole numbers, ``scale`` times as large and rounded down; a score is
    their inner product, and equal scores go by id.  Each anchor has its
    ``positives`` best rows of the same label.  For each, the ``negatives`` best rows
    of other labels are returned whose score is within ``shares``, in percent of the
    positive's.  Anchors without any are left out.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = usable(vectors).select("id", "label", whole_components(F.col("embedding"), scale).alias("vector"), anchor.alias("anchor"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    rows = scratch.save(rows.repartitionByRange("length", "id").sortWithinPartitions("length"), "vectors")
    count, width = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    blocks = -(-count // ANCHORS)
    results = []
    for number in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).orderBy("id")
        anchors = Bucket.of(chosen.select("id", "label", "vector").toArrow(), width)
        limits = np.full((len(anchors.ids), 1), np.iinfo(np.int64).min), np.full((len(anchors.ids), 1), np.iinfo(np.int64).max)
        near = scratch.save(scan(rows, Block(anchors, *limits, True, positives), width), "positives")
        # At most ``positives`` rows for each anchor of the block.
        at, slot, score = (x.to_numpy() for x in near.select("anchor", "rank", "score").toArrow().columns)
        at, slot = np.searchsorted(anchors.ids, at), slot - 1
        low = np.full((len(anchors.ids), positives), np.iinfo(np.int64).max)
        high = np.full((len(anchors.ids), positives), np.iinfo(np.int64).min)
        low[at, slot], high[at, slot] = -(-shares[0] * score // 100), shares[1] * score // 100
        far = scan(rows, Block(anchors, low, high, False, negatives), width).withColumnsRenamed({"id": "negative_id", "score": "negative_score", "rank": "place"})
        pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(scratch.save(far.join(pairs, ["anchor", "slot"]), "negatives"))
    columns = [F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"]
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, results).select(*columns)
