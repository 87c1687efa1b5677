"""Mix sources of documents to target weights by Sainte-Laguë apportionment.

Each source is to supply words in proportion to its weight, but at most
``max_repeat`` times what it has. Its documents are dealt to shards of bounded
size; the words of a shard, documents in a seeded order, are cut into blocks of
equal length. A source gets one block for every quotient target / (2k + 1) of at
least half a block. As block lengths differ between shards, they go to the shards in
proportion to the shards' own blocks: first the whole part of each share, then
one more to the highest quotients. Within a shard, all blocks are taken equally
often and a seeded choice of them once more.

Null and empty texts have size 0 and nothing is taken from them. A null source
is a source of its own and comes last. Rows that share an id are separate
documents. The result depends only on the rows and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from deskflow.llm.common import cut, word_count
from deskflow.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: int) -> DataFrame:
    """One row per source: its size and target words.

    Filling all sources at the level ``words = level * weight`` until the total
    is reached is what resharing the excess ends in; a source stops at its cap.
    """
    every = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, 0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(every), F.lit(0.0))) / F.sum(
        F.when(~F.col("capped"), F.col("weight"))
    ).over(every)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(ordered))
        .withColumn("weight", F.get(cycle, (F.col("number") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(max_repeat))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.least(F.sum("source_size").over(every) * share, F.sum("cap").over(every)))
        .withColumn("later", F.sum("weight").over(every) - F.sum("weight").over(full_first))
        .withColumn("capped", F.sum("cap").over(full_first) + F.col("full_at") * F.col("later") <= F.col("total"))
        .withColumn("level", level)
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")))
        .select("number", "source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 128,
    shard_words: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and ``taken`` words.

    ``weights`` repeat over the sources in code point order; together the
    sources supply ``share`` times all words.
    """
    sizes = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = cut(source_targets(sizes, weights, share, max_repeat))
    same_source = sizes["source"].eqNullSafe(sources["source"])
    n_shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    dealt = (
        sizes.join(sources, same_source)
        .select("doc_id", sizes["source"], "size", "number", "source_size", "target")
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod("order", n_shards))
    )
    # A power of two of blocks, so that an odd multiplier permutes them.
    shards = (
        dealt.where("size > 0")
        .groupBy("number", "shard")
        .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("blocks", F.pow(2.0, F.greatest(F.round(F.log2(F.col("words") / block_words)), F.lit(0.0))).cast("long"))
    )
    source = Window.partitionBy("number")
    by_quotient = source.orderBy((F.col("blocks") / (2 * F.col("whole") + 1)).desc(), "shard")
    quotas = (
        shards.withColumn("all_blocks", F.sum("blocks").over(source))
        .withColumn("seats", F.round(F.col("target") * F.col("all_blocks") / F.col("source_size")))
        .withColumn("part", F.col("seats") * F.col("blocks") / F.col("all_blocks"))
        .withColumn("whole", F.least(F.floor("part"), max_repeat * F.col("blocks")))
        .withColumn("open", (F.col("whole") < max_repeat * F.col("blocks")).cast("int"))
        .withColumn("left", F.col("seats") - F.sum("whole").over(source))
        .withColumn("rank", F.sum("open").over(by_quotient))
        .withColumn("quota", (F.col("whole") + F.when((F.col("open") == 1) & (F.col("rank") <= F.col("left")), 1).otherwise(0)).cast("long"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "number", "shard"))
        .select("number", "shard", "words", "blocks", "quota", "draw")
    )
    line = Window.partitionBy("number", "shard").orderBy("order", "doc_id", "size")
    placed = (
        dealt.where("size > 0")
        .join(quotas, ["number", "shard"])
        .withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    words, blocks = F.col("words"), F.col("blocks")
    block_of = lambda word: F.floor(((word + 1) * blocks - 1) / words)
    edge = lambda block: F.floor(block * words / blocks)
    # "draw" shifts and multiplies the block's number within the shard.
    place = lambda block: F.pmod(block * (F.pmod("draw", F.lit(1 << 20)) * 2 + 1) + F.pmod(F.shiftright("draw", 24), F.lit(1 << 20)), blocks)
    times = lambda block: F.floor(F.col("quota") / blocks) + F.when(place(block) < F.col("quota") % blocks, 1).otherwise(0)
    overlap = lambda block: F.least(edge(block + 1), F.col("end")) - F.greatest(edge(block), F.col("start"))
    taken = F.aggregate(
        F.sequence(block_of(F.col("start")), block_of(F.col("end") - 1)),
        F.lit(0).cast("long"),
        lambda total, block: total + (overlap(block) * times(block)).cast("long"),
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return placed.select(*columns, taken.alias("taken")).unionByName(
        dealt.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    )


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(read_table(spark, root, "documents"))
