"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. Two fingerprints link when at most ``distance``
bits differ. Cut into ``blocks`` blocks, such a pair agrees on at least
``blocks - distance`` of them, so each fingerprint is filed under every choice
of that many blocks, and only fingerprints filed together are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import connected_components, in_small_batches, read_table
from tillroll.session import materialize

BITS = 64
SEED = 42
#: Fingerprints filed together up to this number are compared pair by pair, more by way of common neighbours.
PAIRWISE = 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of ``text``; 0 if it is null or has no word.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    shorter than a shingle counts as one shingle. Repeated shingles count
    each time. A bit is set if it is set in over half the shingle hashes.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(tokens) - words + 1)].tolist()
    stops = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts[k : k + (1 << 16)], stops[k : k + (1 << 16)])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return in_small_batches(docs).withColumn(name, simhash(text))


def _block_masks(blocks: int, distance: int) -> list[tuple[int, list[int]]]:
    """Each choice of blocks that a linked pair can share: its bit mask and the bits outside it."""
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    chosen = []
    for pick in itertools.combinations(range(blocks), blocks - distance):
        inside = {bit for k in pick for bit in range(cuts[k], cuts[k + 1])}
        chosen.append((_signed(sum(1 << bit for bit in inside)), [bit for bit in range(BITS) if bit not in inside]))
    return chosen


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(fingerprints: DataFrame, distance: int = 2, blocks: int = 5) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``distance`` bits.

    ``fingerprints`` has one column ``fp`` of distinct values. Every link is
    checked by its Hamming distance. In a small block every close pair is a
    link. In a crowded one the pairs would grow with the square of its size.
    There, fingerprints two bits apart meet at a value that differs from
    either in one bit, and all that know such a value link to the smallest of
    them (for one bit: to the fingerprint that has the value). This joins the
    same fingerprints through fewer links, with no cap.
    """
    if not 1 <= distance <= 2:
        raise ValueError("distance must be 1 or 2")
    masks = _block_masks(blocks, distance)
    filed = fingerprints.select(
        "fp",
        F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("block")) for k, (mask, _) in enumerate(masks)))).alias("at"),
    ).select("fp", "at.*")
    keys = ["choice", "block"]
    shared = materialize(filed.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1"))
    filed = materialize(filed.join(shared, keys))
    few = filed.where(F.col("size") <= PAIRWISE)
    pairs = few.alias("x").join(few.alias("y"), keys).where("x.fp < y.fp").select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    free = F.element_at(F.array(*(F.array(*(F.lit(_signed(1 << bit)) for bit in [*bits])) for _, bits in masks)), F.col("choice") + 1)
    met = filed.where(F.col("size") > PAIRWISE).select(
        *keys, "fp", F.explode(F.concat(F.array(F.lit(0).cast("long")), free)).alias("flip")
    ).select(*keys, "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("via"))
    known = met if distance == 2 else met.where("fp = via")
    hubs = materialize(known.groupBy(*keys, "via").agg(F.min("fp").alias("hub")))
    around = met.join(hubs, [*keys, "via"]).where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    return pairs.union(around).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, blocks: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest key reachable over near-duplicate links.

    Returns ``key``, ``fingerprint`` (signed long) and ``component`` for every
    row. Null, empty and blank texts have fingerprint 0 and link like others.
    Repeated rows and equal keys are kept as they are; a null key never names
    a component unless it is alone in it. Other columns are not used.
    Only one row for each distinct fingerprint takes part in the joins.
    """
    marked = materialize(with_fingerprint(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), words).select("id", F.col("fingerprint").alias("fp")))
    first = materialize(marked.groupBy("fp").agg(F.min("id").alias("first")))
    parts = connected_components(near_links(first.select("fp"), distance, blocks))
    linked = materialize(first.join(parts, first["fp"] == parts["node"]).select("fp", "component", "first"))
    named = linked.groupBy("component").agg(F.min("first").alias("least"))
    of = linked.join(named, "component").select("fp", "least")
    names = materialize(first.join(of, "fp", "left").select("fp", F.coalesce("least", "first").alias("component")))
    return marked.join(names, "fp").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its hexadecimal SimHash and its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
