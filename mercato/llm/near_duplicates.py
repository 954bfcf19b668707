"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.8.  The join runs in four steps:

1. Each text becomes a set of shingle hashes.  The hashes travel in packed
   blocks, cut by hash value, to learn how many sets hold each of them.
   Shingles of a single set can't be shared and are dropped; a set that is left
   with less than 80 % of its shingles has no partner.
2. Linked sets must share one of the rarest ``n - ceil(0.8 n) + 1`` shingles of
   each.  Sets that do are brought together in clusters.
3. Within a cluster, shingles are hashed into 64 groups and every set becomes
   the point of its group counts.  A count-vector R-tree bounds the overlap of
   a set with a whole subtree by the sum of the coordinates' minima; only pairs
   that survive are compared exactly.  Clusters beyond a page are split into
   pairs of pages, so no task holds more than two pages.
4. Links become groups by connected components.

Equal sets are one node throughout, however many documents carry them.  Sets
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.tables import Scratch, columns_of, free_name, numbered, stored
from mercato.llm.wordhash import find_words, mix, shingles, small_batches

WIDTH = 5
PERCENT = 80
#: Shingles gathered by a task before it packs them into blocks.
BLOCK_SHINGLES = 1 << 21
#: Bytes of text for each hash range, so that the shingles of a range fit one task.
RANGE_BYTES = 1 << 25
#: Shingles of one range that one task looks up; a range with more, as a very common shingle makes it, is split by block.
LOOKUP_SHINGLES = 1 << 24
#: Shingles of a page of a cluster.
PAGE_SHINGLES = 1 << 21
GROUPS = 64

_SETS = "row long, key long, n long, block long, place int, range int, places binary, hashes binary"


def _read_sets(ranges: int):
    """Texts to sets: one row per document, and one row of ``n`` shingles per block and hash range.

    ``places`` tells the sets of a block apart; kept as steps, it compresses to little.
    """

    def pack(block: int, sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(sets)
        place = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
        part = ((every >> np.uint64(32)) % np.uint64(ranges)).astype(np.min_scalar_type(ranges - 1))
        order = np.argsort(part, kind="stable")
        low, place, part = every[order].astype(np.uint32), place[order], part[order]
        found = np.unique(part)
        cuts = [*np.searchsorted(part, found), len(part)]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        return _batch(
            len(spans),
            n=np.diff(cuts),
            block=np.full(len(spans), block),
            range=found.astype(np.int32),
            places=[np.diff(place[a:b], prepend=place.dtype.type(0)).tobytes() for a, b in spans],
            hashes=[low[a:b].tobytes() for a, b in spans],
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[np.ndarray] = []
        places: dict[int, int] = {}
        size = 0
        for batch in small_batches(batches, "text"):
            found = find_words(batch.column("text"))
            hashes = found.hashes()
            cuts = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            keys, counts, at = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            blocks = np.full(batch.num_rows, block)
            for i in range(batch.num_rows):
                own = np.unique(shingles(hashes[cuts[i] : cuts[i + 1]], WIDTH))
                if not len(own):
                    continue
                counts[i] = len(own)
                keys[i] = key = int(mix(mix(own).sum(keepdims=True)).view(np.int64)[0])
                if key not in places:
                    places[key] = len(held)
                    held.append(own)
                    size += len(own)
                at[i], blocks[i] = places[key], block
                if size >= BLOCK_SHINGLES or len(held) == 1 << 16:
                    yield pack(block, held)
                    held, places, size, block = [], {}, 0, block + 1
            yield _batch(batch.num_rows, row=batch.column("row"), key=keys, n=counts, block=blocks, place=at.astype(np.int32))
        if held:
            yield pack(block, held)

    return read


_TYPES = {"row": pa.int64(), "key": pa.int64(), "n": pa.int64(), "block": pa.int64(), "place": pa.int32(), "range": pa.int32(), "places": pa.binary(), "hashes": pa.binary()}


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """A batch of ``_SETS`` rows; columns that aren't given are null."""
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, t) if columns.get(c) is None else pa.array(columns[c], t) if not isinstance(columns[c], pa.Array) else columns[c] for c, t in _TYPES.items()],
        names=list(_TYPES),
    )


def _pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 32-bit values as steps, with equal-ranking bytes side by side so that they compress."""
    return np.diff(values, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _count_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(np.frombuffer(h, np.uint32), return_counts=True) for h in batch.column("hashes").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("range"), pa.array([_pack_sorted(v) for v, _ in found], pa.binary()), pa.array([np.minimum(c, 65535).astype(np.uint16).tobytes() for _, c in found], pa.binary())],
            names=["range", "hashes", "counts"],
        )


def _shared_hashes(table: pa.Table) -> pa.Table:
    """Hashes of one range that occur more than once, with their rarity."""
    values = np.concatenate([_unpack_sorted(x) for x in table.column("hashes").to_pylist()])
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint16)
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    total = np.add.reduceat(counts, first)
    shared = total > 1
    return pa.table(
        {
            "range": table.column("range")[:1].cast(pa.int32()),
            "hashes": pa.array([_pack_sorted(values[first][shared])], pa.binary()),
            "rarity": pa.array([_rarity(total[shared]).tobytes()], pa.binary()),
        }
    )


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale from 0 to 255: as they are up to 64, then 16 steps for each doubling."""
    return np.minimum(np.where(counts < 64, counts, 64 + 16 * np.log2(np.maximum(counts, 64) / 64)), 255).astype(np.uint8)


def _look_up(blocks: pa.Table, shared: pa.Table) -> pa.Table:
    """The shared shingles of some blocks of one range, with their rarity in a column of its own, which compresses."""
    out: list[tuple[int, int, bytes, bytes, bytes]] = []
    values = np.concatenate([np.zeros(0, np.uint32), *map(_unpack_sorted, shared.column("hashes").to_pylist())])
    if len(values):
        rarity = np.frombuffer(shared.column("rarity")[0].as_py(), np.uint8)
        number = shared.column("range")[0].as_py()
        for block, places, hashes in zip(*(blocks.column(c).to_pylist() for c in ("block", "places", "hashes")), strict=True):
            own = np.frombuffer(hashes, np.uint32)
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            hit = values[at] == own
            place = np.cumsum(np.frombuffer(places, np.uint16), dtype=np.uint16)[hit]
            out.append((block, number, np.diff(place, prepend=np.uint16(0)).tobytes(), own[hit].tobytes(), rarity[at[hit]].tobytes()))
    kinds = {"block": pa.int64(), "range": pa.int32(), "places": pa.binary(), "hashes": pa.binary(), "rarity": pa.binary()}
    return pa.table({c: pa.array([x[k] for x in out], t) for k, (c, t) in enumerate(kinds.items())})


def _codes(found: pa.Table) -> np.ndarray:
    """A code for each shingle.

    It leads with the rarity, so that codes sort from rare to frequent and in the
    same order for every set.
    """
    hashes = np.frombuffer(b"".join(found.column("hashes").to_pylist()), np.uint32).astype(np.int64)
    rarity = np.frombuffer(b"".join(found.column("rarity").to_pylist()), np.uint8).astype(np.int64)
    sizes = [len(x) for x in found.column("rarity").to_pylist()]
    return rarity << 55 | np.repeat(found.column("range").to_numpy().astype(np.int64), sizes) << 32 | hashes


def _pack_codes(codes: np.ndarray) -> bytes:
    """Sorted codes with equal-ranking bytes side by side: of eight bytes, all but the hash compress to little."""
    return codes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_codes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _profiles(found: pa.Table, documents: pa.Table) -> pa.Table:
    """The sets of one block that share enough shingles to have a partner, with the codes of those shingles.

    ``rare`` has the rarest, of which any two linked sets have one in common.
    """
    place = np.concatenate([np.zeros(0, np.uint16), *(np.cumsum(np.frombuffer(p, np.uint16), dtype=np.uint16) for p in found.column("places").to_pylist())])
    codes = _codes(found)
    order = np.lexsort((codes, place))
    place, codes = place[order], codes[order]
    at, sizes = (documents.column(c).to_numpy() for c in ("place", "n"))
    first, last = np.searchsorted(place, at, "left"), np.searchsorted(place, at, "right")
    kept = np.flatnonzero(100 * (last - first) >= PERCENT * sizes)
    ends = last + 1 + -PERCENT * sizes // 100
    return pa.table(
        {
            "key": documents.column("key").take(pa.array(kept)),
            "n": documents.column("n").take(pa.array(kept)),
            "rare": pa.array([codes[first[i] : ends[i]] for i in kept], pa.list_(pa.int64())),
            "codes": pa.array([_pack_codes(codes[first[i] : last[i]]) for i in kept], pa.binary()),
        }
    )


class CountTree:
    """An R-tree over points of group counts, loaded in bulk.

    A node keeps the largest count of each group and the smallest set size
    below it, which bound what any set below can share with a query.
    """

    FAN = 16

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        self.order = np.concatenate(self._tiles(np.arange(len(sizes))))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > self.FAN:
            high, small = self.levels[-1]
            cuts = np.arange(0, len(small), self.FAN)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(small, cuts)))

    def _tiles(self, rows: np.ndarray) -> list[np.ndarray]:
        """Halve the points along their widest coordinate until they fit one leaf."""
        if len(rows) <= self.FAN:
            return [rows]
        points = self.counts[rows]
        axis = int(np.argmax(points.max(0) - points.min(0)))
        rows = rows[np.argsort(points[:, axis], kind="stable")]
        middle = (len(rows) // 2 + self.FAN - 1) // self.FAN * self.FAN
        return self._tiles(rows[:middle]) + self._tiles(rows[middle:]) if middle < len(rows) else [rows]

    def may_link(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Points whose overlap with the query can reach the threshold."""
        near = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            high, small = self.levels[level]
            overlap = np.minimum(high[near], counts).sum(1)
            near = near[(100 + PERCENT) * overlap >= PERCENT * (small[near] + size)]
            if level:
                below = len(self.levels[level - 1][1])
                near = (near[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                near = near[near < below]
        return self.order[near]


def _link_page_pair(table: pa.Table) -> pa.Table:
    """Links that connect the sets of one page, or the sets of two pages with each other."""
    table = table.combine_chunks()
    keys, sizes, pages = (table.column(c).to_numpy() for c in ("key", "n", "page"))
    codes = [_unpack_codes(x) for x in table.column("codes").to_pylist()]
    doc = np.repeat(np.arange(len(keys)), [len(c) for c in codes])
    counts = np.bincount(doc * GROUPS + (np.concatenate(codes) & (GROUPS - 1)), minlength=len(keys) * GROUPS)
    counts = counts.reshape(-1, GROUPS).astype(np.int32)
    across = len(np.unique(pages)) > 1
    tree, part, links = CountTree(counts, sizes), np.arange(len(keys)), []
    for i in range(len(keys)):
        near = tree.may_link(counts[i], sizes[i])
        near = near[(near > i) & ((pages[near] != pages[i]) | (not across))]
        while len(near := near[part[near] != part[i]]):
            j, near = near[0], near[1:]
            both = len(np.intersect1d(codes[i], codes[j], assume_unique=True))
            if 100 * both >= PERCENT * (sizes[i] + sizes[j] - both):
                links.append((keys[i], keys[j]))
                part[part == part[j]] = part[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links(sets: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Edges (a, b) between keys of different sets that connect all linked sets.

    Removes the table ``sets``, the largest one, as soon as it has been read.
    """
    documents = documents.where("n > 0").select("key", "n", "block", "place")
    blocks = sets.where("range is not null").select("range", "block", "places", "hashes")
    crowded = (
        sets.where("range is not null").groupBy("range").agg(F.ceil(F.sum("n") / LOOKUP_SHINGLES).cast("int").alias("lookups")).where("lookups > 1")
    )
    crowded = F.broadcast(scratch.save(crowded, "crowded"))  # a minority of the ranges, as these follow the size of the texts
    lookups = F.coalesce("lookups", F.lit(1))
    shared = (
        blocks.select("range", "hashes")
        .mapInArrow(_count_in_block, "range int, hashes binary, counts binary")
        .groupBy("range")
        .applyInArrow(_shared_hashes, "range int, hashes binary, rarity binary")
        .join(crowded, "range", "left")
        .select("range", "hashes", "rarity", F.explode(F.sequence(F.lit(0), lookups - 1)).alias("lookup"))
    )
    blocks = blocks.join(crowded, "range", "left").select("range", "block", "places", "hashes", F.pmod(F.hash("block"), lookups).alias("lookup"))
    found = (
        blocks.groupBy("range", "lookup")
        .cogroup(shared.groupBy("range", "lookup"))
        .applyInArrow(_look_up, "block long, range int, places binary, hashes binary, rarity binary")
    )
    # A set that several blocks hold is looked at in the first of them.
    owners = documents.groupBy("key").agg(F.min("n").alias("n"), F.min(F.struct("block", "place")).alias("at")).select("key", "n", "at.*")
    profiles = found.groupBy("block").cogroup(owners.groupBy("block")).applyInArrow(_profiles, "key long, n long, rare array<long>, codes binary")
    profiles = scratch.save(profiles, "profiles")
    scratch.drop(sets)
    meetings = scratch.save(profiles.select("key", F.explode("rare").alias("code")), "meetings")
    hubs = meetings.groupBy("code").agg(F.min("key").alias("b"), F.max("key").alias("high")).where("b != high")
    clusters = connected_components(meetings.join(hubs, "code").select(F.col("key").alias("a"), "b"), scratch)
    scratch.drop(meetings)
    members = profiles.drop("rare").join(clusters.withColumnRenamed("node", "key"), "key")
    pages = members.groupBy("component").agg(F.ceil(F.sum("n") / PAGE_SHINGLES).cast("int").alias("pages"))
    page, other = F.col("page"), F.col("other")
    paired = (
        members.join(pages, "component")
        .withColumn("page", F.pmod(F.xxhash64("key"), "pages").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)))
        .select("component", F.least(page, other).alias("low"), F.greatest(page, other).alias("high"), "page", "key", "n", "codes")
    )
    return paired.groupBy("component", "low", "high").applyInArrow(_link_page_pair, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` number, ``doc_id``, ``n_shingles``, ``component_id`` and ``first_row``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included; ``first_row`` is the row of the document with that id, the
    first such row when ids repeat.  ``row`` is the number that ``numbered``
    gives the documents.  A text of one to four words counts as one shingle.  A
    null or blank text has no shingle and is a group of its own, as is its row.
    Null ids come last: a group of null ids alone has a null ``component_id``.
    Other columns of ``docs`` are not read.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    texts = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), scratch)
    source = numbered(texts, "row")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES), 1 << 23)
    sets = scratch.save(source.select("row", "text").mapInArrow(_read_sets(ranges), _SETS), "sets")
    keys = scratch.save(sets.where("row is not null").select("row", "key", "n", "block", "place"), "keys")
    groups = scratch.save(connected_components(_links(sets, keys, scratch), scratch), "groups")
    ids = source.select("row", "doc_id")
    documents = scratch.save(
        keys.select("row", "n", "key").join(ids, "row")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("row", "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("component")),
        "documents",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    firsts = scratch.save(documents.where("n > 0").groupBy("component").agg(first), "firsts")
    return documents.join(firsts, "component", "left").select(
        "row", "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("first.row", "row").alias("first_row"),
    )


def keep_one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without words have no duplicates and all stay.
    """
    docs = stored(docs, Scratch(docs.sparkSession))
    groups = near_duplicate_groups(docs, text, doc_id)
    row = free_name(docs, "row")
    others = groups.where("row != first_row").select(F.col("row").alias(row))
    return numbered(docs, row).join(others, row, "left_anti").select(*columns_of(docs))
