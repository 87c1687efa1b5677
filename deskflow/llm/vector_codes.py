"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

A vector's components become integers, and the vector is cut into equal parts. Each
part position has a codebook of at most 64 entries, fitted in a few rounds: every part
takes its nearest entry, then every entry moves to the mean of its parts.

The nearest entry is found without comparing all of them (Orchard's search). Each entry
has a list of the others, nearest first. A search walks along the list of the best entry
so far, skips those it has visited, and starts on the new list whenever an entry is
better. It ends once the next entry lies farther from the best one than twice the best
one's distance from the part: by the triangle inequality none beyond can be nearer.
Integers make that exact.

Vectors that are null or hold null or non-finite components are dropped. Vectors of
different lengths have codebooks of their own. Where the parts can't be equal, they
differ by one component at most. Null ids come after all others when the first entries
are chosen; of equal ids, the vectors decide. Components so large that squared distances
would exceed 64 bits count as the largest that don't (524,288 for 64 components).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from deskflow.llm.common import cut, sized
from deskflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256

#: For each length of vectors, the entries as rows; a part's entries are a range of columns.
Codebooks = dict[int, np.ndarray]


def _part(length: int, part: int) -> slice:
    return slice(part * length // PARTS, (part + 1) * length // PARTS)


def _integers(column: pa.Array, length: int) -> np.ndarray:
    limit = math.isqrt((1 << 62) // max(length, 1)) // 2
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * values), -limit, limit).astype(np.int64)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; of equally near ones the first."""
    gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, lists, axis=1)
    best, distance = np.zeros(len(points), np.int64), ((points - entries[0]) ** 2).sum(axis=1)
    place, visited = np.zeros(len(points), np.int64), np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    walking = np.arange(len(points))
    while len(walking):
        at, step = best[walking], place[walking]
        on = gaps[at, step] <= 4 * distance[walking]
        walking, entry = walking[on], lists[at[on], step[on]]
        place[walking] += 1
        new = ~visited[walking, entry]
        asked, entry = walking[new], entry[new]
        visited[asked, entry] = True
        found = ((points[asked] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[asked]) | (found == distance[asked]) & (entry < best[asked])
        moved = asked[better]
        best[moved], distance[moved], place[moved] = entry[better], found[better], 0
        walking = walking[place[walking] < len(entries)]
    return best, distance


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.array(batch["embedding"].value_lengths())
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _first_entries(kept: DataFrame) -> Codebooks:
    order = Window.partitionBy("length").orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    rows = (
        kept.select("vec_id", "embedding", F.size("embedding").alias("length"))
        .withColumn("number", F.row_number().over(order)).where(F.col("number") <= ENTRIES).orderBy("length", "number")
        .select("embedding").toArrow().combine_chunks()
    )
    return {length: _integers(part["embedding"], length) for batch in rows.to_batches() for length, part in _by_length(batch)}


def _moved(kept: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry as the mean of the parts nearest to it, rounded down; entries without parts stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {length: np.zeros_like(book) for length, book in books.items()}
        count = {length: np.zeros_like(book) for length, book in books.items()}
        for batch in batches:
            for length, rows in _by_length(batch):
                values = _integers(rows["embedding"], length)
                for part in (_part(length, p) for p in range(PARTS)):
                    entry, _ = nearest_entries(values[:, part], books[length][:, part])
                    np.add.at(total[length][:, part], entry, values[:, part])
                    count[length][:, part] += np.bincount(entry, minlength=len(books[length]))[:, None]
        for length in books:
            entry, position = np.nonzero(count[length])
            yield pa.RecordBatch.from_pydict({
                "length": np.full(len(entry), length), "entry": entry, "position": position,
                "total": total[length][entry, position], "n": count[length][entry, position],
            })

    moved = {length: book.copy() for length, book in books.items()}
    found = (
        kept.select("embedding").mapInArrow(sums, "length long, entry long, position long, total long, n long")
        .groupBy("length", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    for r in found.collect():  # as many rows as the codebooks have components
        moved[r.length][r.entry, r.position] = r.total // r.n
    return moved


def _digest(book: np.ndarray) -> str:
    parts = (book[:, _part(book.shape[1], p)].ravel().tolist() for p in range(PARTS))
    return hashlib.sha256(",".join(str(x) for part in parts for x in part).encode()).hexdigest()


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """The code of every usable row of ``vectors`` (vec_id, embedding, label).

    ``code`` has two hex digits for each part; ``error`` is the squared distance between
    the integer vector and what the code stands for, ``label_error`` its sum over the
    label. ``codebooks_sha256`` tells which codebooks belong to the codes.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "embedding", "label").where(finite)
    books = _first_entries(kept)
    for _ in range(ROUNDS):
        books = _moved(kept, books)
    digests = {length: _digest(book) for length, book in books.items()}

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch):
                values = _integers(rows["embedding"], length)
                found = [nearest_entries(values[:, part], books[length][:, part]) for part in (_part(length, p) for p in range(PARTS))]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": rows["vec_id"], "label": rows["label"], "code": [c.tobytes().hex() for c in code],
                    "error": sum(distance for _, distance in found), "codebooks_sha256": [digests[length]] * len(code),
                })

    kind = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = cut(kept.mapInArrow(codes, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long, codebooks_sha256 string"))
    labels = cut(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    return coded.join(sized(labels), coded["label"].eqNullSafe(labels["of"])).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings and how far they are off."""
    return encode_vectors(read_table(spark, root, "embeddings"))
