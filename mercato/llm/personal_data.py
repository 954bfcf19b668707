"""Personal data in texts: fixed rules first, then what their finds teach.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers.  They
are the seeds.  Each seed induces lexical patterns: the form it has, and the words
before and after it.  Other strings that look like identifiers are candidates, for
example a number that a rule took for a part of a longer one.

Patterns and the strings they match make a graph.  In each round, a pattern's
score for a kind is a lower bound of the share of its strings known to be of
that kind.  Strings of patterns that score high become known too, which can lift
other patterns in the next round.  It ends when a round adds nothing.  Every mention
of a known string is then personal data.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import Scratch
from mercato.llm.wordhash import small_batches

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Digits with up to three separators between them: all IP and card numbers lie within such runs.
NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9])*+")
FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
MANY_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
PLUS_DIGITS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Digits that an identifier has: phone numbers the fewest, card numbers the most.
FEWEST, MOST = 9, 19
#: Groups of digits, parted by spaces, that a candidate has at most: tables of small numbers are no identifiers.
GROUPS = 6
#: Characters on either side of a string in which its neighbouring words are sought.
CONTEXT = 60

#: Patterns are trusted from this lower bound on, at so many standard deviations; 27 strings, all known, just reach it.
TRUSTED, DEVIATIONS = 0.75, 3.0

Span = tuple[int, int, int]


def has_check_digit(digits: str) -> bool:
    """Whether the last digit fits the others by Luhn's rule."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """(kind, start, end) of everything that the fixed rules find, and the runs of numbers in the text."""
    spans, runs = [], []
    after = 0
    for at in re.finditer("@", text):
        start = after + len(text[after : at.start()].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at.end()) if start < at.start() else None
        after = found.end() if found else at.end()
        if found:
            spans.append((EMAIL, start, after))
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        runs.append(run.span())
        for found in FOUR_PARTS.finditer(text, *run.span()):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.group().split(".")):
                spans.append((IP, *found.span()))
        for found in MANY_DIGITS.finditer(text, *run.span()):
            digits = digits_of(found.group())
            if len(digits) <= MOST and has_check_digit(digits):
                spans.append((CARD, *found.span()))
    for found in PLUS_DIGITS.finditer(text):
        if FEWEST <= len(digits_of(found.group())) <= 15:
            spans.append((PHONE, *found.span()))
    return sorted(spans), runs


def uncovered(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a stretch of text overlaps none of the spans."""
    starts, ends = [], []
    for start, end in sorted((start, end) for _, start, end in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return lambda start, end: (place := bisect_right(ends, start)) == len(ends) or starts[place] >= end


def candidates(text: str, spans: list[Span], runs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Other strings that may be identifiers: parts of runs of numbers, cut at spaces, and words with an @."""
    free = uncovered(spans)
    for begin, stop in runs:
        words = [(begin + w.start(), begin + w.end()) for w in re.finditer(r"[^\x20]+", text[begin:stop])]
        counts = [len(digits_of(text[a:b])) for a, b in words]
        for first, (start, _) in enumerate(words):
            total = 0
            for place in range(first, min(first + GROUPS, len(words))):
                end, total = words[place][1], total + counts[place]
                if total > MOST:
                    break
                if total >= FEWEST and text[end - 1].isdecimal() and free(start, end):
                    yield start, end
    for at in re.finditer("@", text):
        name = re.search(r"\w[^\s@]*\Z", text[max(0, at.start() - CONTEXT) : at.start()])
        host = re.match(r"[^\s@]*\w", text[at.end() : at.end() + CONTEXT])
        if name and host and free(start := at.start() - len(name.group()), end := at.end() + host.end()):
            yield start, end


def patterns_of(text: str, start: int, end: int) -> list[str]:
    """The form of a string, and its neighbouring words: each is a pattern that the string matches."""
    own = text[start:end]
    digits = digits_of(own)
    if "@" in own:
        kind, form = "@", re.sub("[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", own))
    else:
        kind, form = "#", re.sub("[0-9]", "0", own) + ("*" if 13 <= len(digits) <= MOST and has_check_digit(digits) else "")
    before = re.findall(r"[^\W\d_]+", text[max(0, start - CONTEXT) : start].lower())[-2:]
    after = re.findall(r"[^\W\d_]+", text[end : end + CONTEXT].lower())[:1]
    found = [f"form {form}"]
    found += [f"{before[-1]} {kind}"] if before else []
    found += [f"{' '.join(before)} {kind}"] if len(before) == 2 else []
    return found + ([f"{kind} {after[0]}"] if after else [])


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
MENTION = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("string", pa.string()), ("patterns", pa.list_(pa.string()))])


def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the rules find in each text, and all strings of interest with their patterns."""
    for batch in (part for whole in batches for part in small_batches([whole], "text")):
        found, mentions = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans, runs = rule_spans(text) if re.search("[0-9@]", text) else ([], [])
            strings = spans + [(None, *span) for span in candidates(text, spans, runs)]
            found.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
            mentions.append([{"kind": kind, "start": a, "end": b, "string": text[a:b].lower(), "patterns": patterns_of(text, a, b)} for kind, a, b in strings])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(SPAN)), pa.array(mentions, pa.list_(MENTION))], ["doc_id", "base", "mentions"])


def lower_bound(known: Column, total: Column) -> Column:
    """Wilson's lower bound of a share."""
    share, square = known / total, DEVIATIONS**2
    return (share + square / (2 * total) - DEVIATIONS * F.sqrt(share * (1 - share) / total + square / (4 * total * total))) / (1 + square / total)


def known_strings(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """(string, kind) of all strings that are known at the end, each of one kind."""
    strings = mentions.select("string", "kind", F.explode("patterns").alias("pattern"))
    edges = scratch.save(strings.groupBy("pattern", "string").agg(F.min("kind").alias("kind")), "edges")
    known = scratch.save(mentions.where("kind is not null").groupBy("string").agg(F.min("kind").alias("kind")), "known")
    trusted = None
    while True:
        # Each string counts once for a pattern, however often it is said.
        states = edges.drop("kind").join(known, "string", "left")
        counts = states.groupBy("pattern", "kind").agg(F.count("*").alias("strings"))
        shares = counts.withColumn("total", F.sum("strings").over(Window.partitionBy("pattern"))).where("kind is not null")
        found = scratch.save(shares.select("pattern", F.col("kind").alias("taught"), lower_bound(F.col("strings"), F.col("total")).alias("score")).where(F.col("score") >= TRUSTED), "patterns")
        if trusted is not None and found.count() == trusted:
            return known
        trusted = found.count()
        taught = edges.join(found, "pattern").groupBy("string").agg(F.max_by("taught", F.struct("score", -F.col("taught"))).alias("taught"))
        following = known.join(taught, "string", "full").select("string", F.coalesce("kind", "taught").alias("kind"))
        known = scratch.save(following, "known")


def separate(spans: Column) -> Column:
    """Sorted spans without those that overlap an earlier one; of two that start together, the longer stays."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    nothing = F.slice(spans, 1, 0)
    return F.aggregate(ordered, nothing, lambda kept, s: F.when((F.size(kept) == 0) | (F.element_at(kept, -1)["end"] <= s["start"]), F.concat(kept, F.array(s))).otherwise(kept))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, learned) for every row of ``docs``, which has doc_id and text.

    Both are arrays of (kind, start, end), in this order: ``kind`` is a place in ``KINDS``,
    positions count characters, and ``end`` is exclusive.  ``base`` has what the rules
    find, ``learned`` what was discovered besides; the two don't overlap.  A null
    text is empty.  Repeated rows are examined each for itself.  Other columns are
    ignored.  A small table teaches nothing: see ``TRUSTED``.
    """
    scratch = Scratch(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:int,start:int,end:int>>"
    mention = "array<struct<kind:int,start:int,end:int,string:string,patterns:array<string>>>"
    found = docs.select("doc_id", "text").mapInArrow(examine, f"doc_id {kind}, base {span}, mentions {mention}")
    # The number is written with the row, so it stays the same whenever the table is read.
    found = scratch.save(found.withColumn("row", F.monotonically_increasing_id()), "spans")
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    known = known_strings(mentions, scratch)
    learned = mentions.where("kind is null").drop("kind").join(known, "string").groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned"))
    learned = learned.withColumn("learned", F.sort_array(separate(F.col("learned"))))
    return found.join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", F.slice("base", 1, 0)).alias("learned"))
