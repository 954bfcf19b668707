"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target size.  A document of a source should then appear
``target / source size`` times: a whole number of times, and once more with a
fractional probability.  Rounding pairs documents of a source and moves mass,
measured in words, from one to the other at random until one of the two is in
or out for good.  That keeps each document's probability and the source's total.

Documents are paired within chunks of a source.  What a chunk leaves over, one
document at most, is paired again with the leftovers of other chunks, up a tree
with a fixed fan-in, until one document per source remains and is rounded.  The
words that this adds or takes away are made up for by the last, smallest
documents settled before, so a source comes as near to its target as they allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import WORD, Scratch, columns_of, free_name, numbered, stored

#: Documents that one chunk pairs, on average, and leftovers that meet in a node of the tree.
CHUNK, FAN_IN = 1 << 16, 256
#: Settled documents of a source that can make up for the last rounding.
SMALLEST = 64
#: A source's target, and so a document's words in the mix, as a multiple of its size, at most.
MOST = 3.0

_ROWS = "source string, chunk long, size long, row long, copies long, share double, draw double"


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, weight): the weights in turn, over the sources in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select("source", F.get(given, (place % len(weights)).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: float = MOST) -> DataFrame:
    """(source, source_size, target, documents) for ``sizes`` (source, source_size, documents).

    The sources share the size of all by weight.  A target stops at ``most``
    times its source's size, and what is left goes to the others by weight,
    until no target is above.  A source without a weight gets nothing.
    """
    table = sizes.join(weights.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    table = table.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    ceiling, rate, full = most * F.col("source_size"), 0.0, -1
    while True:
        stopped = F.lit(rate) * F.col("weight") >= ceiling
        left, weight, now = table.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(stopped, ceiling)), F.lit(0.0)), F.sum(F.when(~stopped, F.col("weight"))), F.count(F.when(stopped, 1))
        ).first()
        if now == full or not weight:
            break
        full, rate = now, max(rate, left / weight)
    return table.withColumn("target", F.least(F.lit(rate) * F.col("weight"), ceiling)).drop("weight")


def _pair(last: bool):
    """Round the shares of sorted rows; a row is left with a fractional share if it ends its chunk."""

    def settle(held: list, row: list) -> tuple[list, list]:
        """Move mass between two rows (number, size, copies, share, draw): the settled one, the other one."""
        gain = min(held[1] * (1 - held[3]), row[1] * row[3])
        loss = min(held[1] * held[3], row[1] * (1 - row[3]))
        moved = gain if row[4] * (gain + loss) < loss else -loss
        full = held[1] * (1 - held[3]) if moved > 0 else held[1] * held[3]
        if abs(moved) == full:
            held[3], row[3] = float(moved > 0), row[3] - moved / row[1]
            return held, row
        held[3], row[3] = held[3] + moved / held[1], float(moved < 0)
        return row, held

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, held, recent = None, None, []

        def close() -> list:
            """The rows that the ending chunk still holds."""
            if last and held is not None:
                share, held[3] = held[3], float(held[3] >= 0.5)
                over = held[1] * (held[3] - share)
                for row in sorted(recent, key=lambda r: -r[1]):
                    if row[1] <= abs(over) and row[3] == float(over > 0):
                        row[3] = float(over < 0)
                        over += row[1] if over < 0 else -row[1]
            return [(*chunk, row) for row in ([held] if held is not None else []) + recent]

        for batch in batches:
            out = []
            for source, at, size, row, copies, share, draw in batch.itertuples(index=False, name=None):
                now, new = (source, at), [row, size, copies, share, draw]
                if now != chunk:
                    out += close() if chunk else []
                    chunk, held, recent = now, None, []
                if not 0 < share < 1 or not size:
                    out.append((*now, new))
                elif held is None:
                    held = new
                else:
                    done, held = settle(held, new)
                    recent.append(done)
                    if not 0 < held[3] < 1:
                        recent.append(held)
                        held = None
                    out += [(*now, row) for row in recent[:-SMALLEST]]
                    recent = recent[-SMALLEST:]
            yield _frame(out)
        if chunk:
            yield _frame(close())

    return pair


def _frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame([(s, c, r[1], r[0], r[2], r[3], r[4]) for s, c, r in rows], columns=["source", "chunk", "size", "row", "copies", "share", "draw"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: (row, doc_id, size, source_size, target, copies).

    ``weights`` (source, weight) defaults to ``cyclic_weights``.  Size is the
    number of words; a null text has none.  Documents without words are taken
    once and don't count.  ``row`` is the number that ``numbered`` gives the
    documents.  A null source is a source.  The draws come from ids and sizes,
    so reruns agree.  Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size")), scratch)
    rows = scratch.save(numbered(rows, "row"), "sizes")
    sizes = scratch.save(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("row").alias("documents")), "sources")
    targets = scratch.save(source_targets(sizes, cyclic_weights(sizes) if weights is None else weights), "targets").withColumnRenamed("source", "_of")
    same = F.col("source").eqNullSafe(F.col("_of"))
    times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    chunks = F.ceil(F.col("documents") / CHUNK)
    level = rows.join(targets, same).select(
        "source", F.pmod(F.xxhash64("doc_id", "size"), chunks).alias("chunk"), "size", "row", F.floor(times).alias("copies"), (times - F.floor(times)).alias("share"),
        (F.shiftrightunsigned(F.xxhash64("size", "doc_id", F.lit("draw")), 11) / float(1 << 53)).alias("draw"),
    )
    most = targets.agg(F.max(chunks)).first()[0] or 1
    settled = []
    while True:
        ordered = level.repartition("source", "chunk").sortWithinPartitions("source", "chunk", F.desc("size"), "draw", "row")
        paired = scratch.save(ordered.mapInPandas(_pair(most == 1), _ROWS), "paired")
        open_ = (F.col("share") > 0) & (F.col("share") < 1) & (F.col("size") > 0)
        settled.append(paired.where(~open_))
        if most == 1:
            break
        most = -(-most // FAN_IN)
        level = paired.where(open_).withColumn("chunk", F.floor(F.col("chunk") / FAN_IN))
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.union(more)
    taken = taken.select("row", (F.col("copies") + F.col("share").cast("long")).alias("copies"))
    return rows.join(taken, "row").join(targets, same).select("row", "doc_id", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: DataFrame | None = None, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every document as often as the mix takes it."""
    docs = stored(docs, Scratch(docs.sparkSession))
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    taken = mix_sources(docs, weights, text, source, doc_id).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    return numbered(docs, row).join(taken, row).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*columns_of(docs))
