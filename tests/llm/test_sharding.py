import zlib
from collections import Counter, defaultdict

from tillroll.llm.sharding import shard_documents


def check(rows, found, shards):
    """Every row once, counts at most one apart, gapless slots; returns the shards of each text."""
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((k, len((t or "").encode()) + 1, crc(t)) for k, t in rows)
    slots, texts = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        texts[r["text_crc32"]][r["shard"]] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    return texts


def test_equal_texts_meet_in_one_shard(spark):
    rows = [(k, f"text {k // 4 if k < 400 else k}") for k in range(1001)]
    texts = check(rows, shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect(), 8)
    groups = [shards for shards in texts.values() if sum(shards.values()) > 1]
    assert len(groups) == 100 and sum(len(s) == 1 for s in groups) >= 98


def test_a_text_that_a_third_of_all_rows_share(spark):
    rows = [(k, "é" if k % 3 == 0 else f"pair {k // 6} {k % 3}") for k in range(900)]
    texts = check(rows, shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect(), 8)
    small = [s for s in texts.values() if 1 < sum(s.values()) < 10]
    assert sum(len(s) == 1 for s in small) >= 0.95 * len(small)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "x"), (2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as shard", "8 as node")
    check(rows, shard_documents(docs, 3).collect(), 3)
    assert shard_documents(docs.limit(0)).count() == 0
