import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm.simhash import fingerprint, near_duplicates, near_links
from tillroll.llm.tables import connected_components


def by_hand(text, words=3):
    """The fingerprint bit by bit, over a list of shingles."""
    tokens = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """Groups by comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "One TWO three four", "É é x y z É", "a b c " * 50])
def test_fingerprint_matches_the_definition(text):
    assert fingerprint(text) == by_hand(text)


def test_spark_hashes_shingles_with_the_same_function(spark):
    got = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert got % (1 << 64) == fingerprint("One two three") == xxhash.xxh64_intdigest("one two three", 42)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(values)[:3]:  # crowds around one value share most of their blocks
        values |= {seed ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for _ in range(90)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = components([v % (1 << 64) for v in values], distance)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    pairs = {(want[k], got.get(v, v)) for k, v in enumerate(values)}
    assert len(pairs) == len(set(want)) == len({g for _, g in pairs})


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(200)}


def test_odd_rows(spark):
    rows = [(5, "the same words here"), (3, "The same words HERE"), (3, "The same words HERE"), (9, None), (7, " "), (None, "alone with these words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("extra"))
    got = sorted(((r["doc_id"], r["component"]) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3), (3, 3), (5, 3), (7, 7), (9, 7), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
