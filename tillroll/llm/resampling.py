"""Draw the documents that resemble a target text collection most (importance resampling).

Runs of one to three words are counted in hashed buckets, once for the whole
corpus and once for the target. A bucket's gain says how much likelier the
target holds its features than the corpus does. A document weighs the sum of
the gains of its features. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to those
weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_small_batches, read_table, stored, with_global_position

BUCKETS, LONGEST_RUN = 10_000, 3
#: What a word is made of, once A-Z are lower case: digits, a-z and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters of a text that are cut into words at a time.
PORTION = 1 << 20
#: Bytes of a word up to which checksums are joined by table.
TABLE_BYTES = 64


class RunBuckets:
    """Buckets of all runs of one to three neighbouring words of a text.

    An untrained split of the lower-cased text gives its words. A run reaches
    from the start of its first word to the end of its last one, with one
    space between words; its bucket is the CRC-32 of these bytes modulo
    ``BUCKETS``. The checksum of a run follows from those of its words: going
    on by n bytes is a linear map of the bits known so far, kept as a table for
    each n.
    """

    def __init__(self):
        from tokenizers import Regex, pre_tokenizers

        self.split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        self.between = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
        values = [[b << 8 * k for b in range(256)] for k in range(4)]
        self.table = np.array([[[self._on(x, n) for x in part] for part in values] for n in range(TABLE_BYTES + 1)], np.uint32)

    @staticmethod
    def _on(crc: int, length: int) -> int:
        zeros = bytes(length)
        return crc32(zeros, crc) ^ crc32(zeros)

    def _joined(self, first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of two strings written one after the other, the second of ``lengths`` bytes."""
        near = np.minimum(lengths, TABLE_BYTES)
        moved = np.zeros_like(first)
        for k in range(4):
            moved ^= self.table[near, k, (first >> np.uint32(8 * k)) & np.uint32(255)]
        for k in np.flatnonzero(lengths > TABLE_BYTES):
            moved[k] = self._on(int(first[k]), int(lengths[k]))
        return moved ^ second

    def _portions(self, text: str) -> Iterator[str]:
        """``text`` in portions that end between words."""
        at = 0
        while at < len(text):
            end = self.between.search(text, at + PORTION)
            yield text[at : (end := end.start() if end else len(text))]
            at = end

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Checksum and bytes of each word."""
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # bytes know no capitals but A-Z
        found = []
        for portion in self._portions(text):
            words = " ".join([word for word, _ in self.split(portion)]).encode().split()
            found.append((np.fromiter(map(crc32, words), np.uint32, len(words)), np.fromiter(map(len, words), np.int64, len(words))))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def of(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text its number of words, and the bucket of every run, repeats included."""
        alone, lengths = zip(*map(self._words, texts)) if texts else ((), ())
        counts = np.array([len(x) for x in alone], np.int64)
        if not counts.sum():
            return counts, [np.zeros(0, np.uint16)] * len(texts)
        runs, lengths, text = np.concatenate(alone), np.concatenate(lengths), np.repeat(np.arange(len(texts)), counts)
        spaced = self._joined(np.full(len(runs), crc32(b" "), np.uint32), runs, lengths)
        buckets, of = [runs % BUCKETS], [text]
        for more in range(1, min(LONGEST_RUN, len(text))):
            runs = self._joined(runs[:-1], spaced[more:], lengths[more:] + 1)
            whole = text[more:] == text[:-more]  # a run does not reach into the next text
            buckets.append(runs[whole] % BUCKETS)
            of.append(text[more:][whole])
        order, of = np.concatenate(buckets).astype(np.uint16), np.concatenate(of)
        order = order[np.argsort(of, kind="stable")]
        return counts, np.split(order, np.cumsum(np.bincount(of, minlength=len(texts)))[:-1])


def with_run_buckets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``buckets`` (little-endian 16-bit numbers) of each whole text.

    Null texts and texts without a word have no features.
    """
    held: list[RunBuckets] = []

    @F.arrow_udf("n_words long, buckets binary")
    def counted(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(RunBuckets())
        words, found = held[0].of([t.as_py() or "" for t in texts])
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array([b.astype("<u2").tobytes() for b in found], pa.binary())], ["n_words", "buckets"])

    runs = F.col("_runs")
    return in_small_batches(docs).withColumn("_runs", counted(text)).withColumns({
        "n_words": runs["n_words"], "n_features": F.shiftright(F.octet_length(runs["buckets"]), 1).cast("long"), "buckets": runs["buckets"]
    }).drop("_runs")


def bucket_histogram(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of ``features``. Tasks count their own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of target share over corpus share of each bucket, rounded down; each bucket counts once more than it occurs."""
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int = 42) -> Column:
    """1000 times standard Gumbel noise, rounded down, from a hash of ``seed`` and ``key``: the same on every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row: 1 for the highest score, null if not drawn; ties go to the
    smaller key. Texts that are null or have no word weigh 0. Rows with equal
    keys get equal noise. Only the counts of the 10,000 buckets reach the
    driver. An empty target makes frequent features weigh less than rare ones.
    """
    known = stored(with_run_buckets(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text").drop("_text"), "run-buckets")
    wanted = with_run_buckets(target.select(F.col(text).alias("_text")), "_text")
    gains = bucket_gains(bucket_histogram(known), bucket_histogram(wanted))

    @F.arrow_udf("long")
    def weight(buckets: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(b.as_py(), "<u2")].sum()) for b in buckets], pa.int64())

    scored = known.select("_key", "n_features", (F.col("n_words") >= least_words).alias("_long"), weight("buckets").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("_key"), seed))
    placed = with_global_position(scored, [F.col("_long").desc(), F.col("score").desc(), F.col("_key")], "rank")
    drawn = known.where(F.col("n_words") >= least_words).count() * percent // 100
    return placed.select(F.col("_key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the 5% drawn by it."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
