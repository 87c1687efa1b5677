"""Ethereum blocks, transactions and mempool sightings.

``txs`` holds one row per mined transaction (with repeats), ``mempool_log``
the sightings of pending transactions by the desk's nodes. The jobs derive
first sightings, per-block public visibility, inclusion delay, fee summaries,
builder blocks and the next batch of settled blocks to load.

Scale: every join is on the transaction hash or block number; sightings are
reduced per hash (or per hash and block) before joining, and range bounds
are residual filters on that equi-join, never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import is_epoch, ms_between
from deskflow.plans.opportunities import distinct_arb_ops
from deskflow.sources.tables import read_table

PUBLIC_NODE_LIMIT = 50
PUBLIC_WINDOW_S = 15
BUCKET_BLOCKS = 1000


def mempool_first_seen(mempool_log: DataFrame) -> DataFrame:
    """Earliest known sighting of each hash and the number of nodes that saw it."""
    known = mempool_log.where(~is_epoch("received_at"))
    return known.groupBy("hash").agg(
        F.min("received_at").alias("first_seen"), F.count_distinct("node_id").alias("nodes")
    )


def block_last_public_tx(txs: DataFrame, mempool_log: DataFrame, node_limit: int = PUBLIC_NODE_LIMIT,
                         window_s: int = PUBLIC_WINDOW_S) -> DataFrame:
    """Per block, the latest first public sighting among its transactions.

    A block that carries several times counts with the earliest.

    Sightings count from nodes below ``node_limit`` within ``window_s``
    seconds up to the block time. A block with none is private.
    """
    blocks = txs.groupBy("block_number").agg(F.min("block_timestamp").alias("block_timestamp"))
    block_txs = txs.select("block_number", F.col("tx_hash").alias("hash")).distinct().join(blocks, "block_number")
    seen = mempool_log.where(F.col("node_id") < node_limit).select("hash", "received_at").distinct()
    within = block_txs.join(seen, "hash").where(
        (F.col("received_at") >= F.col("block_timestamp") - F.expr(f"interval {window_s} seconds"))
        & (F.col("received_at") <= F.col("block_timestamp"))
    )
    per_tx = within.groupBy("block_number", "hash").agg(F.min("received_at").alias("first_at"))
    per_block = per_tx.groupBy("block_number").agg(F.max("first_at").alias("last_public_tx_at"))
    out = blocks.join(per_block, "block_number", "left")
    return out.select(
        "block_number", "block_timestamp", "last_public_tx_at", F.col("last_public_tx_at").isNull().alias("is_private")
    )


def tx_inclusion_delay(txs: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Milliseconds from a transaction's first sighting to its block (negative if seen later)."""
    t = txs.select("tx_hash", "block_number", "block_timestamp").distinct()
    j = t.join(first_seen.select(F.col("hash").alias("tx_hash"), "first_seen"), "tx_hash")
    return j.select("tx_hash", "block_number", "block_timestamp", "first_seen",
                    ms_between("first_seen", "block_timestamp").alias("delay_ms"))


def block_fee_summary(txs: DataFrame, mempool_log: DataFrame) -> DataFrame:
    """Per block: transaction mix, fees, burnt base fee, bribes and public visibility.

    Each transaction of a block is one row once repeats are dropped, so rows
    are counted, not distinct hashes, which would shuffle every row several times.
    """
    by_miner = F.lower("sender") == F.lower("miner")
    t = txs.select(
        "block_number", "miner", "tx_hash", "gas_used", "base_fee", "bribe",
        by_miner.alias("_by_miner"), (F.col("gas_price") * F.col("gas_used")).alias("_fee"),
    ).dropDuplicates(["block_number", "tx_hash"])
    seen = mempool_log.where(~is_epoch("received_at")).select(F.col("hash").alias("tx_hash")).distinct().withColumn(
        "_seen", F.lit(True)
    )
    t = t.join(seen, "tx_hash", "left").withColumn("_seen", F.coalesce("_seen", F.lit(False)))
    h = F.col("tx_hash")
    return t.groupBy("block_number", "miner").agg(
        F.count(h).alias("txs"),
        F.count(F.when(F.col("_by_miner"), h)).alias("miner_txs"),
        F.sum("_fee").alias("fees_eth"),
        (F.max("base_fee") * F.sum("gas_used")).alias("burnt_eth"),
        F.sum("bribe").alias("bribes_eth"),
        F.count(F.when(F.col("_seen"), h)).alias("seen_txs"),
        F.count(F.when(~F.col("_by_miner") & ~F.col("_seen"), h)).alias("private_txs"),
    )


def builder_blocks(txs: DataFrame, builders: Sequence[str] = ()) -> DataFrame:
    """A block is a builder block when the miner sent one of its transactions or is listed."""
    listed = [b.lower() for b in builders]
    by_miner = F.lower("sender") == F.lower("miner")
    g = txs.groupBy("block_number", "miner").agg(F.bool_or(by_miner).alias("_sent"))
    flag = F.col("_sent")
    if listed:
        flag = flag | F.lower("miner").isin(*listed)
    return g.select("block_number", "miner", flag.alias("is_builder_block"))


def settled_block_batch(txs: DataFrame, cursor: int, cap: int = 500, hold_back: int = 2) -> DataFrame:
    """The next blocks to load: after ``cursor``, leaving the ``hold_back`` newest, at most ``cap``.

    The top-``cap`` is an ordered limit, which Spark runs as a per-partition
    top-k followed by a merge, not a global sort.
    """
    top = txs.agg(F.max("block_number")).first()[0]
    if top is None:
        top = cursor
    cand = txs.select("block_number", "tx_hash").where(
        (F.col("block_number") > cursor) & (F.col("block_number") <= F.lit(top - hold_back))
    )
    counts = cand.groupBy("block_number").agg(F.count_distinct("tx_hash").alias("tx_count"))
    return counts.orderBy("block_number").limit(cap)


def eth_price_by_block_bucket(txs: DataFrame, arb_ops: DataFrame, width: int = BUCKET_BLOCKS) -> DataFrame:
    """Mean ETH price of each block's ``width``-block bucket, from the opportunity feed."""
    ops = distinct_arb_ops(arb_ops).where((F.col("chain") == "ETH") & (F.col("price_eth_usd") > 0))
    prices = ops.groupBy(F.floor(F.col("block_number") / width).cast("bigint").alias("bucket")).agg(
        F.avg("price_eth_usd").alias("eth_price_usd")
    )
    blocks = txs.select("block_number").distinct().withColumn("bucket", F.floor(F.col("block_number") / width).cast("bigint"))
    return blocks.join(prices, "bucket", "left").select("block_number", "bucket", "eth_price_usd")


def run_mempool_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return mempool_first_seen(read_table(spark, root, "mempool_log"))


def run_block_last_public_tx(spark: SparkSession, root: str) -> DataFrame:
    return block_last_public_tx(read_table(spark, root, "txs"), read_table(spark, root, "mempool_log"))


def run_tx_inclusion_delay(spark: SparkSession, root: str) -> DataFrame:
    return tx_inclusion_delay(read_table(spark, root, "txs"), run_mempool_first_seen(spark, root))


def run_block_fee_summary(spark: SparkSession, root: str) -> DataFrame:
    return block_fee_summary(read_table(spark, root, "txs"), read_table(spark, root, "mempool_log"))


def run_builder_blocks(spark: SparkSession, root: str, builders: Sequence[str] = ()) -> DataFrame:
    return builder_blocks(read_table(spark, root, "txs"), builders)


def run_settled_block_batch(spark: SparkSession, root: str, cursor: int | None = None, cap: int = 500) -> DataFrame:
    """The first batch after ``cursor`` (default: before the oldest block)."""
    txs = read_table(spark, root, "txs")
    if cursor is None:
        cursor = txs.agg(F.min("block_number")).first()[0] - 1
    return settled_block_batch(txs, cursor, cap)


def run_eth_price_by_block_bucket(spark: SparkSession, root: str) -> DataFrame:
    return eth_price_by_block_bucket(read_table(spark, root, "txs"), read_table(spark, root, "arb_ops"))


MEMPOOL_FIRST_SEEN_SQL = """
SELECT hash, timezone('UTC', min(received_at)) AS first_seen, count(DISTINCT node_id) AS nodes
FROM mempool_log WHERE epoch_us(received_at) <> 0 GROUP BY hash
"""

BLOCK_LAST_PUBLIC_TX_SQL = """
WITH b AS (SELECT block_number, min(block_timestamp) AS block_timestamp FROM txs GROUP BY block_number),
t AS (SELECT DISTINCT block_number, b.block_timestamp, tx_hash FROM txs JOIN b USING (block_number)),
f AS (SELECT t.block_number, t.tx_hash, min(m.received_at) AS first_at
      FROM t JOIN mempool_log m ON m.hash = t.tx_hash AND m.node_id < 50
       AND m.received_at BETWEEN t.block_timestamp - INTERVAL 15 SECOND AND t.block_timestamp
      GROUP BY ALL),
l AS (SELECT block_number, max(first_at) AS last_at FROM f GROUP BY ALL)
SELECT b.block_number, timezone('UTC', b.block_timestamp) AS block_timestamp,
       timezone('UTC', l.last_at) AS last_public_tx_at, l.last_at IS NULL AS is_private
FROM b LEFT JOIN l USING (block_number)
"""

TX_INCLUSION_DELAY_SQL = f"""
WITH f AS ({MEMPOOL_FIRST_SEEN_SQL}),
t AS (SELECT DISTINCT tx_hash, block_number, timezone('UTC', block_timestamp) AS block_timestamp FROM txs)
SELECT t.tx_hash, t.block_number, t.block_timestamp, f.first_seen,
       (epoch_us(t.block_timestamp) - epoch_us(f.first_seen)) / 1000.0 AS delay_ms
FROM t JOIN f ON f.hash = t.tx_hash
"""

BLOCK_FEE_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (block_number, tx_hash) * FROM txs),
s AS (SELECT DISTINCT hash FROM mempool_log WHERE epoch_us(received_at) <> 0),
j AS (SELECT t.*, s.hash IS NOT NULL AS seen, lower(t.sender) = lower(t.miner) AS by_miner
      FROM t LEFT JOIN s ON s.hash = t.tx_hash)
SELECT block_number, miner, count(DISTINCT tx_hash) AS txs,
       count(DISTINCT tx_hash) FILTER (WHERE by_miner) AS miner_txs,
       sum(gas_price * gas_used) AS fees_eth, max(base_fee) * sum(gas_used) AS burnt_eth, sum(bribe) AS bribes_eth,
       count(DISTINCT tx_hash) FILTER (WHERE seen) AS seen_txs,
       count(DISTINCT tx_hash) FILTER (WHERE NOT by_miner AND NOT seen) AS private_txs
FROM j GROUP BY block_number, miner
"""

BUILDER_BLOCKS_SQL = """
SELECT block_number, miner, bool_or(lower(sender) = lower(miner)) AS is_builder_block
FROM txs GROUP BY block_number, miner
"""

SETTLED_BLOCK_BATCH_SQL = """
WITH b AS (SELECT min(block_number) - 1 AS cursor, max(block_number) AS top FROM txs)
SELECT block_number, count(DISTINCT tx_hash) AS tx_count
FROM txs, b WHERE block_number > b.cursor AND block_number <= b.top - 2
GROUP BY block_number ORDER BY block_number LIMIT 500
"""

ETH_PRICE_BY_BLOCK_BUCKET_SQL = """
WITH o AS (SELECT DISTINCT * EXCLUDE (inserted_at) FROM arb_ops WHERE chain = 'ETH' AND price_eth_usd > 0),
p AS (SELECT CAST(floor(block_number / 1000) AS BIGINT) AS bucket, avg(price_eth_usd) AS eth_price_usd FROM o GROUP BY 1),
b AS (SELECT DISTINCT block_number, CAST(floor(block_number / 1000) AS BIGINT) AS bucket FROM txs)
SELECT b.block_number, b.bucket, p.eth_price_usd FROM b LEFT JOIN p USING (bucket)
"""
