"""Rank documents for queries with terms dealt out to owners that work one after another.

Terms weigh more the rarer they are. A few owners share them, the rarest first. A bundle
of queries passes from owner to owner with its accumulators, the scores so far of the
documents that hold a term; each owner adds the contributions of its own terms, and the
last one selects. Documents are dealt to shards of bounded size, and a group is one shard
with its accumulators and postings, so a term in every document is no larger a group than
any other.

After each owner, an accumulator goes if the terms to come can't lift it to what the k-th
best document of its shard has already. No document of the result is lost by that. The
most frequent terms come last, so the many documents that hold only those are never sent on.

Terms are runs of letters and digits, A-Z in lower case; characters outside ASCII count
as letters. Scores are exact integers. A null text, and one without terms, is found by no
query and not counted. Repeated documents are ranked each on its own. Queries with equal
id and text count once; those with equal ids and different texts are ranked separately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from deskflow.llm.common import cut
from deskflow.sources.tables import read_table

#: Share of all contributions that the first owners' terms make; the last owner has the rest.
SHARES = (0.01, 0.1)
#: Accumulators that one shard can have, and contributions that are added at once.
CELLS, CHUNK = 2_000_000, 1_000_000
#: Bytes of query texts in one bundle, which is sent to all executors.
BUNDLE = 1_000_000
#: UTF-8 bytes with letters in lower case and a space for all that separates terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

_CARRIED = "shard long, at long, queries array<int>, scores array<long>"


def find_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the number of the text each comes from."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)) if data else data
    terms = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset))
    flat, of = terms.flatten(), np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
    some = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(some), of[some.to_numpy(zero_copy_only=False)]


class Bundle:
    """Queries, their terms and, once the documents are counted, the weights and owners of those."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        terms, of = find_terms(texts)
        coded = terms.dictionary_encode()
        self.ids, self.terms = ids, coded.dictionary
        pair, self.repeats = np.unique(coded.indices.to_numpy().astype(np.int64) * len(ids) + of, return_counts=True)
        self.term, self.query = np.divmod(pair, max(len(ids), 1))
        self.held = np.bincount(self.term, minlength=len(self.terms))
        self.first = np.cumsum(self.held) - self.held

    def weigh(self, documents: int, words: int, frequency: np.ndarray, most: np.ndarray) -> None:
        """``frequency`` counts the documents that hold a term, ``most`` is its largest count in one."""
        self.documents, self.words = documents, words
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        rarest = np.argsort(frequency, kind="stable")
        work = np.cumsum((frequency * self.held)[rarest])
        self.owner = np.empty(len(rarest), np.int64)
        self.owner[rarest] = np.searchsorted(SHARES, work / max(work[-1], 1))
        # What the terms after each owner can add to a document at most.
        reach = (self.weight * self.impact(most, 75))[self.term] * self.repeats
        self.rest = [np.bincount(self.query, reach * (self.owner[self.term] > k), len(self.ids)) for k in range(len(SHARES) + 1)]

    def impact(self, count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 12 * size)

    def add(self, scores: np.ndarray, at: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Add to ``scores`` (documents by queries) what each term in a document gives to the queries that hold it."""
        ends = np.cumsum(self.held[term])
        cells = scores.reshape(-1)
        for start in range(0, int(ends[-1]) if len(ends) else 0, CHUNK):
            some = slice(*np.searchsorted(ends, (start, start + CHUNK), side="right"))
            n = self.held[term[some]]
            use = np.repeat(self.first[term[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            amount = np.repeat(self.weight[term[some]] * impact[some], n) * self.repeats[use]
            np.add.at(cells, np.repeat(at[some], n) * len(self.ids) + self.query[use], amount)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each list, and all their elements."""
    column = column.combine_chunks()
    return column.value_lengths().to_numpy(), column.flatten().to_numpy()


def _owner_stage(shared: Broadcast, owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds an owner's terms to the accumulators of a shard; the last owner returns the best documents."""

    def stage(carried: pa.Table, postings: pa.Table) -> pa.Table:
        bundle: Bundle = shared.value
        order = pc.sort_indices(postings, [("doc_id", "ascending"), ("at", "ascending")], null_placement="at_start")
        postings = postings.take(order)
        docs, place = np.unique(np.concatenate([postings["at"].to_numpy(), carried["at"].to_numpy()]), return_index=True)
        place = np.argsort(place)  # documents of the postings first, in the order of their ids
        docs = docs[place]
        by_at = np.argsort(docs)
        row = lambda at: by_at[np.searchsorted(docs, at, sorter=by_at)]
        scores = np.zeros((len(docs), len(bundle.ids)), np.int64)
        n, queries = _lists(carried["queries"])
        scores[np.repeat(row(carried["at"].to_numpy()), n), queries] = _lists(carried["scores"])[1]
        n, terms = _lists(postings["terms"])
        bundle.add(scores, np.repeat(row(postings["at"].to_numpy()), n), terms, _lists(postings["impacts"])[1])
        best = np.partition(scores, -k, axis=0)[-k] if len(scores) >= k else np.zeros(len(bundle.ids), np.int64)
        if owner < len(SHARES):
            kept = (scores > 0) & (scores + bundle.rest[owner] >= best)
            n = kept.sum(axis=1)
            some, ends = n > 0, np.concatenate([[0], np.cumsum(n[n > 0])]).astype(np.int32)
            return pa.table({
                "shard": pa.array(np.full(some.sum(), (carried if len(carried) else postings)["shard"][0].as_py())), "at": docs[some],
                "queries": pa.ListArray.from_arrays(ends, np.nonzero(kept)[1].astype(np.int32)),
                "scores": pa.ListArray.from_arrays(ends, scores[kept]),
            })
        found = []
        for query, least in enumerate(np.maximum(best, 1)):
            rows = np.flatnonzero(scores[:, query] >= least)
            rows = rows[np.argsort(-scores[rows, query], kind="stable")[:k]]
            found.append((np.full(len(rows), query, np.int32), rows, scores[rows, query]))
        query, rows, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({
            "query": query, "item_id": bundle.ids.take(pa.array(query)), "doc_id": postings["doc_id"].take(pa.array(rows)), "score": score,
        })

    return stage


def _search_bundle(docs: DataFrame, bundle: Bundle, k: int, item: str) -> DataFrame:
    spark, key = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    terms = spark.sparkContext.broadcast(bundle.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms, and how often it has those of the queries."""
        for batch in batches:
            found, of = find_terms(batch["text"])
            term = pc.fill_null(pc.index_in(found, value_set=terms.value), -1).to_numpy()
            width = max(len(terms.value), 1)
            pair, n = np.unique((of * width + term)[term >= 0], return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(batch) + 1) * width).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": np.bincount(of, minlength=len(batch)),
                "terms": pa.ListArray.from_arrays(ends, (pair % width).astype(np.int32)), "counts": pa.ListArray.from_arrays(ends, n.astype(np.int32)),
            })

    counted = cut(docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n long, terms array<int>, counts array<int>"))
    documents, words, matching = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.size("terms") > 0)).first()
    frequency, most = np.zeros((2, len(bundle.terms)), np.int64)
    each = counted.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.count("*").alias("n"), F.max("t.counts").alias("most"))
    for r in each.collect():  # a row for each term of the bundle at most
        frequency[r.terms], most[r.terms] = r.n, r.most
    bundle.weigh(documents, words, frequency, most)
    shared = spark.sparkContext.broadcast(bundle)
    shards = max(1, math.ceil(matching * len(bundle.ids) / CELLS))
    numbered = counted.where(F.size("terms") > 0).withColumn("at", F.monotonically_increasing_id())

    def postings(owner: int) -> DataFrame:
        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bundle: Bundle = shared.value
            for batch in batches:
                size, term = (x.to_numpy() for x in (batch["terms"].value_lengths(), batch["terms"].flatten()))
                length = 75 + 25 * batch["n"].to_numpy() * bundle.documents // bundle.words
                impact = bundle.impact(batch["counts"].flatten().to_numpy().astype(np.int64), np.repeat(length, size))
                mine = bundle.owner[term] == owner
                ends = np.concatenate([[0], np.cumsum(mine)])[np.concatenate([[0], np.cumsum(size)])].astype(np.int32)
                out = pa.RecordBatch.from_pydict({
                    "shard": batch["at"].to_numpy() % shards, "at": batch["at"], "doc_id": batch["doc_id"],
                    "terms": pa.ListArray.from_arrays(ends, term[mine]), "impacts": pa.ListArray.from_arrays(ends, impact[mine]),
                })
                # The last owner needs every document's id.
                yield out if owner == len(SHARES) else out.filter(pa.array(np.diff(ends) > 0))

        return numbered.mapInArrow(own, f"shard long, at long, doc_id {key}, terms array<int>, impacts array<long>")

    scores = spark.createDataFrame([], _CARRIED)
    for owner in range(len(SHARES) + 1):
        last = owner == len(SHARES)
        scores = scores.groupBy("shard").cogroup(postings(owner).groupBy("shard")).applyInArrow(
            _owner_stage(shared, owner, k), f"query int, item_id {item}, doc_id {key}, score long" if last else _CARRIED
        )
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text), with rank and score.

    Equal scores rank by ascending doc_id. A query that no document answers has no rows.
    The documents are read once for each megabyte of query texts.
    """
    item = queries.schema["item_id"].dataType.simpleString()
    asked = queries.where("text is not null").select("item_id", "text").distinct()
    bundles = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUNDLE))
    out = docs.sparkSession.createDataFrame([], f"item_id {item}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for number in range(bundles):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)) == number).orderBy("item_id", "text").toArrow()
        if len(rows):
            out = out.union(_search_bundle(docs, Bundle(rows["item_id"].combine_chunks(), rows["text"].combine_chunks()), k, item))
    return out


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
