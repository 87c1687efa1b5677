"""Group documents whose word shingles overlap: a grouped prefix join.

Two documents with Jaccard similarity t share a shingle among the first
``n - ceil(t * n) + 1`` of each, in any fixed order of all shingles. The order
puts shingles that many documents hold last, so that prefixes rarely meet by
chance. Documents of the same size and prefix form a group, and groups stand in
for their members while candidates are sought.

1. Shingles are counted over all documents; the most frequent ones are marked.
2. Copies (equal sets) are reduced to one representative, and representatives
   to groups.
3. For each prefix shingle, the group in which it stands furthest to the front
   is compared with the others that hold it. In a family of near copies this
   joins most members with as many comparisons as members.
4. Other pairs of groups that share a prefix shingle are compared only if their
   sizes, the shingle's places and the parities of their sets allow enough
   overlap, and only where their members aren't in one component yet. Shingles
   whose holders are all in one component are left out beforehand.

Parities are bits that each tell whether the set holds an odd number of shingles
of one class. Every bit in which two sets differ stands for a shingle that only one
of them holds, which bounds what they can share.

All comparisons are exact, of the full sets. Texts that are null or without words
have no shingles and are similar to nothing. Rows that share an id count as one
document that holds what either holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from deskflow.llm.common import cut, fitted, sized
from deskflow.llm.components import connected_components
from deskflow.llm.shingles import mixed, shingle_sets
from deskflow.sources.tables import read_table

#: Marks of frequent shingles are bits of a table of this many, by the first bits of their hash.
MARK_BITS = 26
#: Shingles are told apart by this many bits when they are counted.
COUNT_BITS = 30
#: At most so many shingles are marked as frequent, the most frequent ones first.
MARKED = 1 << 20
#: Shingles that a task gathers before it passes on their counts.
GATHERED = 1_000_000
#: Columns of 64 parities each. The bound is sharp while sets differ in fewer shingles than there are parities.
PARITIES = [f"odd{k}" for k in range(8)]


def _frequent(docs: DataFrame, width: int, least_level: int = 3) -> np.ndarray:
    """A table of bits that marks shingles held by 2 ** ``least_level`` documents or more.

    Tasks send counts of hashes split by the first bits, as the gaps between sorted
    hashes. The bytes of a gap stand apart, so that the many zeros among them pack well.
    Which shingles are marked changes only how much is compared, not the result.
    """
    spark = docs.sparkSession
    part_bits = min(16, math.ceil(math.log2(max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))))) + 1)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        h, n = np.unique(np.concatenate(held), return_counts=True)
        edges = np.searchsorted(h >> np.uint64(64 - part_bits), np.arange(2**part_bits + 1, dtype=np.uint64))
        codes, n = (h >> np.uint64(64 - COUNT_BITS)).astype(np.uint32), n.astype(np.uint32)
        gaps = lambda a, b, k: np.diff(codes[a:b], prepend=np.uint32(k << COUNT_BITS - part_bits)).view(np.uint8).reshape(-1, 4).T
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([k for k, _, _ in spans], pa.int32()),
            "gaps": pa.array([gaps(a, b, k).tobytes() for k, a, b in spans], pa.binary()),
            "counts": pa.array([n[a:b].tobytes() for _, a, b in spans], pa.binary()),
        })

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for s in shingle_sets(batch["text"], width):
                held.append(s)
                size += len(s)
                if size >= GATHERED:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def leveled(part: pa.Table) -> pa.Table:
        first = np.uint32(part["part"][0].as_py() << COUNT_BITS - part_bits)
        gaps = (np.frombuffer(g, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for g in part["gaps"].to_pylist())
        codes = np.concatenate([first + np.cumsum(g, dtype=np.uint32) for g in gaps])
        order = np.argsort(codes, kind="stable")
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.uint32)[order]
        codes = codes[order]
        first = np.flatnonzero(np.diff(codes, prepend=codes[0] ^ np.uint32(1)))
        levels = np.log2(np.add.reduceat(counts, first, dtype=np.int64)).astype(np.int32)
        slots = codes[first] >> np.uint32(COUNT_BITS - MARK_BITS)
        found = [(level, slots[levels == level]) for level in range(least_level, levels.max() + 1)]
        return pa.table({
            "level": pa.array([level for level, _ in found], pa.int32()),
            "n": pa.array([len(s) for _, s in found], pa.int64()),
            "slots": pa.array([s.tobytes() for _, s in found], pa.binary()),
        })

    levels = cut(
        docs.select("text").mapInArrow(counted, "part int, gaps binary, counts binary")
        .groupBy("part").applyInArrow(leveled, "level int, n long, slots binary")
        .where("n > 0")
    )
    lowest, total = 64, 0
    for level, n in levels.groupBy("level").agg(F.sum("n")).orderBy(F.desc("level")).collect():
        total += n
        if total > MARKED:
            break
        lowest = level
    marks = np.zeros(2**MARK_BITS, bool)
    for row in levels.where(F.col("level") >= lowest).select("slots").toLocalIterator():
        marks[np.frombuffer(row.slots, np.uint32)] = True
    return np.packbits(marks, bitorder="little")


def _signatures(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size ``n``, 128 bits ``a`` and ``b`` that name the set, its parities, its prefix, and a hash of that."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    n_classes = 64 * len(PARITIES)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            sizes, names, prefixes, odd = [], [], [], []
            for s in shingle_sets(batch["text"], width):
                slot = s >> np.uint64(64 - MARK_BITS)
                often = (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                prefix = np.concatenate([s[~often], s[often]])[: len(s) - -(-percent * len(s) // 100) + 1]
                sizes.append(len(s))
                key = mixed(prefix + np.arange(len(prefix), dtype=np.uint64)).sum()
                names.append((s.sum(), mixed(s).sum(), key))
                classes = np.bincount((s % np.uint64(n_classes)).astype(np.int64), minlength=n_classes)
                odd.append(np.packbits((classes & 1).astype(bool)).view(np.int64))
                prefixes.append(prefix.view(np.int64))
            a, b, key = np.array(names, np.uint64).reshape(-1, 3).view(np.int64).T
            parities = np.array(odd, np.int64).reshape(-1, len(PARITIES)).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()), "a": pa.array(a), "b": pa.array(b),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "key": pa.array(key),
                **{name: pa.array(word) for name, word in zip(PARITIES, parities, strict=True)},
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        signed, f"doc_id {kind}, n long, a long, b long, prefix array<long>, key long, {' long, '.join(PARITIES)} long"
    )


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The stored ``pairs`` (a, b) of documents whose full sets are similar enough.

    Sets of ``b`` go straight to where their partner's set is, so each moves once.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "h": pa.array(held, pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()

    def held_by(side: str, asked: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").alias(side), "text").join(sized(asked), side)
        return texts.select("a", "b", "text").mapInArrow(sets, f"a {kind}, b {kind}, h array<long>")

    firsts = cut(pairs.select("a").distinct()).withColumn("b", F.col("a"))
    both = F.size(F.array_intersect("x.h", "y.h"))
    enough = both * 100 >= (F.size("x.h") + F.size("y.h") - both) * percent
    return (
        held_by("a", firsts).alias("x").join(held_by("b", pairs).alias("y"), F.col("x.a") == F.col("y.a"))
        .where(enough).select("y.a", "y.b")
    )


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked if the intersection of their shingle sets is at least
    ``percent`` % of the union; a component is named by its smallest ``doc_id``.
    """
    signatures = cut(_signatures(docs, width, percent, _frequent(docs, width)))
    filled = signatures.where("n > 0 and doc_id is not null")
    copies = fitted(filled.groupBy("n", "a", "b", "key").agg(F.min("doc_id").alias("rep")))
    groups = fitted(filled.groupBy("n", "key").agg(F.min("doc_id").alias("g"), F.any_value("prefix").alias("prefix")))
    members = fitted(copies.join(groups.select("n", "key", "g"), ["n", "key"]).select("g", "rep"))

    places = groups.select("g", "n", F.posexplode("prefix").alias("at", "h"))
    meeting = places.groupBy("h").agg(F.count("*").alias("groups")).where("groups > 1").select("h")
    places = fitted(places.join(meeting, "h"))

    def needed(sizes: Column) -> Column:
        """The overlap that two sets of together ``sizes`` shingles must have."""
        return sizes * percent / (100 + percent) - 1e-6

    def can_be_similar(x: str, y: str) -> Column:
        """Whether enough can overlap if the shingle is the first that both hold."""
        col = lambda side, name: F.col(f"{side}.{name}")
        return F.least(col(x, "n") - col(x, "at"), col(y, "n") - col(y, "at")) >= needed(col(x, "n") + col(y, "n"))

    front = places.groupBy("h").agg(F.min(F.struct("at", "g", "n")).alias("first"))
    hubs = front.select("h", "first.g", "first.n", "first.at")
    starred = (
        hubs.alias("x").join(places.alias("y"), "h").where(F.col("x.g") != F.col("y.g")).where(can_be_similar("x", "y"))
        .select(F.col("x.g").alias("a"), F.col("y.g").alias("g")).distinct()
        .join(members, "g").select("a", F.col("rep").alias("b"))
        .union(members.where("g != rep").select("g", "rep"))
    )
    starred = fitted(starred.distinct())
    links = fitted(_verified(docs, starred, width, percent))

    joined = connected_components(links).withColumnRenamed("id", "rep")
    members = fitted(members.join(joined, "rep", "left").select("g", "rep", F.coalesce("component", "rep").alias("c")))
    spread = members.groupBy("g").agg(F.min("c").alias("low"), F.max("c").alias("high"))
    spread_places = places.join(spread, "g")
    unsettled = spread_places.groupBy("h").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high")
    spread_places = fitted(spread_places.join(unsettled.select("h"), "h"))
    asked = spread_places.select("g").distinct().join(members, "g").select("g", F.col("rep").alias("doc_id"))
    # Bits of "same" are equal in all members of a group, so that they hold for each.
    parities = signatures.select("doc_id", *PARITIES).join(asked, "doc_id").groupBy("g").agg(
        F.struct(*[F.bit_and(p).alias(p) for p in PARITIES]).alias("bits"),
        F.struct(*[F.bitwise_not(F.bit_and(p).bitwiseXOR(F.bit_or(p))).alias(p) for p in PARITIES]).alias("same"),
    )
    spread_places = spread_places.join(parities, "g")
    apart = (F.col("x.low") != F.col("y.high")) | (F.col("x.high") != F.col("y.low"))
    only_one = sum(
        F.bit_count(
            F.col(f"x.bits.{p}").bitwiseXOR(F.col(f"y.bits.{p}")).bitwiseAND(F.col(f"x.same.{p}")).bitwiseAND(F.col(f"y.same.{p}"))
        )
        for p in PARITIES
    )
    sizes = F.col("x.n") + F.col("y.n")
    near = (
        spread_places.alias("x").join(spread_places.alias("y"), "h")
        .where((F.col("x.g") < F.col("y.g")) & apart & can_be_similar("x", "y") & ((sizes - only_one) / 2 >= needed(sizes)))
        .select(F.col("x.g").alias("x"), F.col("y.g").alias("y")).distinct()
        .union(spread.where("low != high").select("g", "g"))
    )
    rest = (
        near.join(members.toDF("x", "a", "ca"), "x").join(members.toDF("y", "b", "cb"), "y")
        .where("ca != cb and (x != y or a < b)").select("a", "b")
        .join(starred, ["a", "b"], "left_anti").join(starred.toDF("b", "a"), ["a", "b"], "left_anti")
    )
    rest = fitted(rest)
    links = links.union(_verified(docs, rest, width, percent))
    linked = connected_components(links).withColumnRenamed("id", "rep")
    named = copies.join(linked, "rep", "left").select("n", "a", "b", F.coalesce("component", "rep").alias("component_id"))
    return signatures.join(named, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(read_table(spark, root, "documents"), width=3, percent=90)
