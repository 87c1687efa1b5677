"""Link vectors that point in nearly the same direction, by collision counting.

Every vector is projected on many random lines. Two vectors at the wanted cosine
lie within a window of each other on most lines, and the number of such
collisions that all but a few such pairs reach is known beforehand. Pairs that
reach it are verified by their exact cosine in double precision.

The first lines also sort the vectors into cells, so that a vector is compared
only with those in the cells that its windows reach; labels with many vectors take
more lines, hence smaller cells. Both the vectors that a cell holds and those that
ask in it are dealt out in pieces, and a group is one piece of each, so its size is
bounded. Copies are compared once, and a task reports counts and enough links to
keep its components together, never all pairs.

Only vectors of equal label and length are compared. A null label or vector, a
zero vector, and one with null or non-finite components link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from deskflow.llm.common import cut
from deskflow.llm.components import connected_components
from deskflow.sources.tables import read_table

#: Lines to count collisions on; fewest and most lines that make up the cells.
LINES, CELL_LINES, MOST_CELL_LINES = 32, 3, 8
#: Vectors of a label for which the fewest lines suffice, and how many times as many vectors make one more line pay:
#: it doubles the copies of a vector but leaves about 0.6 of the pairs to compare.
CROWD, CROWD_STEP = 150_000, 3.3
#: Half a window, in standard deviations of the distance of a pair at the wanted cosine on one line.
WINDOW, CELL_WINDOW = 1.5, 3.6
#: Share of the pairs at the wanted cosine that may fall below the required count.
MISSED = 0.001
#: Vectors of a cell that one group compares others with, and how many times as many it compares with them.
PIECE, ASKING = 4096, 4
#: Odd factors that turn a cell's place on each line into one number; cells that meet in it only share their groups.
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 62) for k in range(MOST_CELL_LINES)], np.int64)


def required_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that pairs at the wanted cosine miss with probability ``missed`` at most."""
    p, below = math.erf(window / math.sqrt(2)), 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if below > missed:
            return count
    return lines


def _lines(length: int, seed: int) -> np.ndarray:
    return np.random.default_rng((seed, length)).standard_normal((length, LINES))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _comparison(cosine: float, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the asking vectors of a cell's piece with those that it holds."""
    window, needed = WINDOW * math.sqrt(2 - 2 * cosine), required_collisions()

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        unit, ids, copies = _matrix(group["embedding"]), group["rep"].to_numpy(), group["copies"].to_numpy()
        at = (unit @ _lines(unit.shape[1], seed)).astype(np.float32)
        # Sorted by the first line, whose wide window bounds what is looked at.
        held = np.flatnonzero(~asks)
        held = held[np.argsort(at[held, 0], kind="stable")]
        reach = CELL_WINDOW / WINDOW * window
        asking = np.flatnonzero(asks)
        first = np.searchsorted(at[held, 0], at[asking, 0] - reach)
        last = np.searchsorted(at[held, 0], at[asking, 0] + reach)
        root = np.arange(len(held))
        a, b, n = [], [], []
        for q, start, end in zip(asking, first, last, strict=True):
            near = held[start:end]
            collisions = (np.abs(at[near] - at[q]) <= window).sum(axis=1)
            found = start + np.flatnonzero(collisions >= needed)
            found = found[(unit[held[found]] @ unit[q] >= cosine) & (ids[held[found]] != ids[q])]
            if len(found):
                joined = np.unique(root[found])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
                a.append(ids[q])
                b.append(ids[held[found[0]]])
                n.append(copies[held[found]].sum())
        moved = np.flatnonzero(root != np.arange(len(held)))
        return pa.table({
            "a": pa.array([*a, *ids[held[moved]]], group["rep"].type),
            "b": pa.array([*b, *ids[held[root[moved]]]], group["rep"].type),
            "n": pa.array([*n, *[0] * len(moved)], pa.int64()),
        })

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.98, seed: int = 11) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label)."""
    reach = CELL_WINDOW * math.sqrt(2 - 2 * cosine)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    named = vectors.select(
        "vec_id", "label", "embedding", usable.alias("usable"),
        F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit("vector"), "embedding").alias("h2"),
    )
    name = ["label", "h1", "h2"]
    copies = cut(
        named.where("usable and vec_id is not null").groupBy(*name)
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    )

    # A label this large has many vectors, so there are few of them.
    crowds = copies.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select(
        "label", F.least(F.round(F.log(F.col("n") / CROWD) / math.log(CROWD_STEP)) + CELL_LINES, F.lit(MOST_CELL_LINES)).cast("int").alias("lines")
    )
    sized = copies.join(F.broadcast(crowds), "label", "left").select(
        "label", "rep", "copies", "embedding", F.coalesce("lines", F.lit(CELL_LINES)).alias("lines")
    )

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vector's own cell, then all that its windows reach."""
        for batch in batches:
            kinds = np.array([(len(v), n) for v, n in zip(batch["embedding"], batch["lines"].to_pylist(), strict=True)]).reshape(-1, 2)
            for length, lines in np.unique(kinds, axis=0):
                part = batch.filter(pa.array((kinds == (length, lines)).all(axis=1)))
                at = _matrix(part["embedding"]) @ _lines(length, seed)[:, :lines]
                low, own, high = (np.floor((at + d) / (2 * reach)).astype(np.int64) * _FACTORS[:lines] for d in (-reach, 0, reach))
                reached = np.zeros((len(at), 1), np.int64)
                for k in range(lines):
                    reached = np.concatenate([reached + low[:, k, None], reached + high[:, k, None]], axis=1)
                code = lambda c: c * 4096 + length
                yield pa.RecordBatch.from_pydict({
                    "label": part["label"], "rep": part["rep"], "copies": part["copies"], "embedding": part["embedding"],
                    "cell": pa.array(code(own.sum(axis=1))), "reached": pa.array([np.unique(c) for c in code(reached)], pa.list_(pa.int64())),
                })

    kind = {f.name: f.dataType.simpleString() for f in vectors.schema}
    fields = f"label {kind['label']}, rep {kind['vec_id']}, copies long, embedding {kind['embedding']}"
    placed = cut(sized.mapInArrow(cells, f"{fields}, cell long, reached array<long>"))
    pieces = (
        placed.select("label", F.col("cell").alias("own"), F.explode("reached").alias("cell")).groupBy("label", "cell")
        .agg(F.ceil(F.count_if(F.col("own") == F.col("cell")) / PIECE).alias("pieces"), F.ceil(F.count("*") / (ASKING * PIECE)).alias("parts"))
        .where("pieces > 0")
    )
    one = lambda n: F.pmod(F.xxhash64("rep"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["label", "cell", "piece", "part", "rep", "copies", "embedding", "asks"]
    held = placed.join(pieces, ["label", "cell"]).withColumns({"piece": one("pieces"), "part": each("parts"), "asks": F.lit(False)})
    asking = (
        placed.withColumn("cell", F.explode("reached")).join(pieces, ["label", "cell"])
        .withColumns({"piece": each("pieces"), "part": one("parts"), "asks": F.lit(True)})
    )

    links = held.select(columns).union(asking.select(columns)).groupBy("label", "cell", "piece", "part").applyInArrow(
        _comparison(cosine, seed), f"a {kind['vec_id']}, b {kind['vec_id']}, n long"
    )
    links = cut(links)
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "rep")
    components = connected_components(links.where("a != b").select("a", "b")).withColumnRenamed("id", "rep")
    linked = (
        copies.select(*name, "rep", "copies").join(counts, "rep", "left").join(components, "rep", "left")
        .select(*name, F.lit(True).alias("usable"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    return named.join(linked, [*name, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return link_vectors(read_table(spark, root, "embeddings"))
