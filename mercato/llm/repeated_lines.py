"""Deleting repeated runs of lines, by prefix doubling over line ids.

Every line becomes an id, and every position of the corpus the start of a
suffix of line ids.  Round k gives two suffixes the same rank if their first
2^k lines agree: such a set is an interval of the suffix array whose longest
common prefix has that length.  Only membership matters here, so ranks are
hashes and need no order.  Suffixes that no longer share their prefix drop out.

A run is deleted if an earlier one equals it and it has ``least_chars``
characters, so that short lines that coincide by chance stay, while those inside
a longer copy go with it.  Every line of such a run is also in a shortest run of
that many characters, one that can't lose its last or its first line, within it.
So only these are compared, of which each line starts one and ends one.  Runs of
n lines are equal if the ranks of their first and of their last 2^k lines are,
where 2^k is the largest power of two up to n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch, columns_of, free_name, numbered, stored

#: Characters of the shortest run that counts as a copy.
LEAST_CHARS = 20


def _later_copies(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Suffixes that share their rank with others, and whether an earlier one does.

    First places are written before they are looked up: only a join of plain
    rows lets Spark deal the copies of a very common line to several tasks.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line")
    first = suffixes.groupBy("rank", "check").agg(F.min(place).alias("first"), F.count("row").alias("n")).where("n > 1").drop("n")
    return suffixes.join(scratch.save(first, "first"), ["rank", "check"]).withColumn("later", place != F.col("first")).drop("first")


def _shortest_runs(shared: DataFrame, least_chars: int) -> DataFrame:
    """(row, doc_id, line, lines): runs of two or more shared lines that have ``least_chars`` characters, but not without their last or their first line."""
    place = F.col("line") - F.row_number().over(Window.partitionBy("row").orderBy("line"))
    stretches = shared.select("row", "doc_id", "line", "chars", place.alias("stretch"))
    after = F.sum("chars").over(Window.partitionBy("row", "stretch").orderBy("line"))
    stretches = stretches.withColumn("after", after).withColumn("before", F.col("after") - F.col("chars"))
    none, line, stretch = F.lit(None).cast("int"), F.col("line"), Window.partitionBy("row", "stretch")

    def points(known: Column, sought: Column) -> DataFrame:
        """Each line twice, by characters: as an end that a run can have, and as the other end of a run that seeks it."""
        both = F.array(F.struct(known.alias("at"), line.alias("known"), none.alias("own")), F.struct(sought.alias("at"), none.alias("known"), line.alias("own")))
        return stretches.select("row", "doc_id", "stretch", F.inline(both))

    last = F.min("known").over(stretch.orderBy(F.desc("at")))
    first = F.max("known").over(stretch.orderBy("at"))
    starting = points(F.col("after"), F.col("before") + least_chars).select("row", "doc_id", F.col("own").alias("line"), last.alias("last"))
    ending = points(F.col("before"), F.col("after") - least_chars).select("row", "doc_id", first.alias("line"), F.col("own").alias("last"))
    return starting.union(ending).where("line < last").distinct().select("row", "doc_id", "line", (F.col("last") - line + 1).alias("lines"))


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_chars: int = LEAST_CHARS) -> DataFrame:
    """(row, lines): the line numbers, from 0, of later copies in each document that has any.

    Copies are told from originals by id, then by place in ``docs``; null ids
    come last.  ``row`` is the number that ``numbered`` gives the documents.
    """
    scratch = Scratch(docs.sparkSession)
    lines = (
        numbered(stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), scratch), "row")
        .select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .select("row", "doc_id", "line", F.xxhash64("text").alias("rank"), F.hash("text").alias("check"), F.length("text").alias("chars"))
    )
    suffixes = scratch.save(_later_copies(scratch.save(lines, "lines"), scratch), "suffixes")
    found = suffixes.where(F.col("later") & (F.col("chars") >= least_chars)).select("row", "line")
    runs = scratch.save(_shortest_runs(suffixes, least_chars), "runs")
    length = 1
    while not runs.where(F.col("lines") >= length).isEmpty():
        start = suffixes.select("row", "line", "rank", "check")
        end = suffixes.select("row", F.col("line").alias("end"), F.struct("rank", "check").alias("half"))
        whole = (
            runs.where((F.col("lines") >= length) & (F.col("lines") < 2 * length)).withColumn("end", F.col("line") + F.col("lines") - length)
            .join(start, ["row", "line"]).join(end, ["row", "end"])
            .select("row", "doc_id", "line", "lines", F.xxhash64("lines", "rank", "half.rank").alias("rank"), F.hash("lines", "check", "half.check").alias("check"))
        )
        copies = _later_copies(scratch.save(whole, "whole"), scratch).where("later")
        found = found.union(copies.select("row", F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("line")))
        after = Window.partitionBy("row").orderBy("line").rangeBetween(length, length)
        pairs = suffixes.withColumn("half", F.first(F.struct("rank", "check")).over(after)).where("half is not null").select(
            "row", "doc_id", "line", F.xxhash64("rank", "half.rank").alias("rank"), F.hash("check", "half.check").alias("check")
        )
        suffixes = scratch.save(_later_copies(scratch.save(pairs, "pairs"), scratch), "suffixes")
        length *= 2
    return found.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def delete_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_chars: int = LEAST_CHARS) -> tuple[DataFrame, str]:
    """``docs`` without later copies of lines, and the name of a new column with their line numbers.

    The column, ``deleted_lines`` with underscores added if ``docs`` has one, is
    empty where nothing was deleted; such texts, null and empty ones among them,
    are as they were.  A text of copies alone becomes empty.
    """
    docs = stored(docs, Scratch(docs.sparkSession))
    row, deleted = free_name(docs, "row"), free_name(docs, "deleted_lines")
    found = repeated_lines(docs, text, doc_id, least_chars).select(F.col("row").alias(row), F.col("lines").alias(deleted))
    lines = F.split(F.col(text), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(deleted))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    joined = numbered(docs, row).join(found, row, "left")
    joined = joined.withColumn(text, F.when(F.col(deleted).isNull(), F.col(text)).otherwise(shorter))
    return joined.select(*columns_of(docs), F.coalesce(deleted, F.array().cast("array<int>")).alias(deleted)), deleted
