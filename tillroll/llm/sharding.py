"""Balanced shards by label propagation, with Spark joins only.

Documents are linked through hubs: a hub is anything that several documents
share, such as an equal text. In each round a document asks for the shard
where most of its neighbours are. Shards have fixed quotas, so each accepts
its askers up to its quota and the others take the places left. Sizes are
therefore exact after every round, while linked documents gather.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import bucket_count, read_table, with_position
from tillroll.session import materialize


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """Put every node into one of ``shards`` shards whose row counts differ by at most one.

    ``nodes`` has a unique ``node``; ``links`` has ``node`` and ``hub``. Both
    must be stored tables. Nodes of one hub are neighbours; no pairs are made.
    Small hubs have the first claim on a shard, members of hubs larger than a
    bucket of rows come next, and nodes without neighbours fill the rest, so
    only hubs that exceed what is left of a quota are cut. Ends after
    ``rounds``, or when every linked node is where it asked to be. Returns
    ``node``, ``shard`` and ``slot``, gapless from 0 in each shard.
    """
    total = nodes.count()
    buckets = bucket_count(total)
    sizes = links.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    links = materialize(links.join(materialize(sizes), "hub").select("node", "hub", "members"))
    # where a node stands in line: by its smallest hub, or by itself if that hub is large or missing
    home = links.groupBy("node").agg(F.min(F.struct("members", "hub")).alias("home"))
    large = F.col("home.members") > max(1, total // buckets)
    line = materialize(nodes.select("node").join(home, "node", "left").select(
        "node",
        F.when(F.col("home").isNull(), 2).when(large, 1).otherwise(0).alias("class"),
        F.when(large | F.col("home").isNull(), F.xxhash64("node")).otherwise(F.xxhash64("home.hub")).alias("stand"),
    ))
    bucket = F.col("class") * buckets + F.pmod("stand", F.lit(buckets))
    order = ["stand", "node"]
    dealt = with_position(line, [], F.pmod(F.xxhash64("node"), F.lit(buckets)), ["node"], "at")
    state = materialize(dealt.select("node", "class", "stand", (F.col("at") % shards).cast("int").alias("shard")))
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    for _ in range(rounds):
        there = materialize(links.join(state.select("node", "shard"), "node").groupBy("hub", "shard").agg(F.count("*").alias("n")))
        # equal counts go to the same shard for all members of a hub
        wish = links.select("node", "hub").join(there, "hub").groupBy("node", "shard").agg(F.sum("n").alias("n"), F.min(F.xxhash64("hub", "shard")).alias("tie"))
        wish = wish.groupBy("node").agg(F.max(F.struct("n", "tie", "shard")).alias("best")).select("node", F.col("best.shard").alias("wish"))
        asking = materialize(state.join(wish, "node", "left").select("node", "class", "stand", "shard", F.coalesce("wish", "shard").alias("wish")))
        if asking.where("wish <> shard").isEmpty():
            break
        ranked = materialize(with_position(asking, ["wish"], bucket, order, "rank"))
        quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("wish") + 1)
        asked = {r["wish"]: r["count"] for r in ranked.groupBy("wish").count().collect()}
        free = [max(0, q - asked.get(s, 0)) for s, q in enumerate(quotas)]
        left_over = materialize(ranked.where(F.col("rank") >= quota).drop("rank"))
        placed = with_position(left_over, [], bucket, order, "rank")
        shard = F.lit(shards - 1)
        for s, end in reversed(list(enumerate(accumulate(free)))):
            shard = F.when(F.col("rank") < end, F.lit(s)).otherwise(shard)
        keep = ["node", "class", "stand"]
        state = materialize(ranked.where(F.col("rank") < quota).select(*keep, F.col("wish").cast("int").alias("shard")).union(placed.select(*keep, shard.cast("int"))))
    return with_position(state, ["shard"], bucket, order, "slot").select("node", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spread documents over shards of equal row counts, equal texts together where quotas allow.

    Returns ``key``, ``size`` (bytes of the text and 1), ``text_crc32``,
    ``shard`` and ``slot`` for every row. A null text has size 1, the checksum
    of an empty text and no neighbours. Repeated rows and keys are kept.
    """
    table = materialize(docs.select(
        F.monotonically_increasing_id().alias("node"), F.col(key).alias("_key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"), F.md5(F.col(text).cast("binary")).alias("hub"),
    ))
    placed = materialize(propagate_labels(table.select("node"), table.where("hub is not null").select("node", "hub"), shards))
    return table.join(placed, "node").select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    placed = shard_documents(read_table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
