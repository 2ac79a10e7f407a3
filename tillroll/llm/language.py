"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its character sequences, hashed
into a fixed table, and a linear softmax on that average names the language.
Both are trained by stochastic gradient descent on a bounded labelled sample.
A temperature and a rejection threshold are fitted on labelled documents that
the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import in_small_batches, read_table

#: Language of texts that are null or have no letter.
UNKNOWN = "und"
SLOTS = 1 << 16
GRAMS = (2, 3, 4)
#: Bytes of a long text whose subwords are looked up at a time.
STRIDE = 1 << 17
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _letters(text: str) -> bytes:
    """Lower-case UTF-8 of ``text`` with one space in place of all ASCII characters that are not letters."""
    return b" " + b" ".join(text.lower().encode().translate(_PLAIN).split()) + b" "


def subwords(line: bytes) -> np.ndarray:
    """Table slots of all byte sequences of 2 to 4 bytes, word borders included."""
    codes, slots = np.frombuffer(line, np.uint8).astype(np.uint32), []
    value = codes
    for size in range(2, GRAMS[-1] + 1):
        value = value[:-1] * np.uint32(0x01000193) + codes[size - 1 :] + np.uint32(size)
        slots.append((value ^ (value >> np.uint32(15))) & np.uint32(SLOTS - 1))
    return np.concatenate(slots)


@dataclass
class LanguageModel:
    """What prediction needs: each slot's contribution to each language, and in a last column whether training saw it."""

    languages: list[str]
    table: np.ndarray
    temperature: float
    threshold: float

    def average(self, text: str) -> np.ndarray:
        """The logit of each language, then the share of subwords that training saw."""
        line, total, n = _letters(text), np.zeros(len(self.languages) + 1), 0
        for k in range(0, max(1, len(line) - 1), STRIDE):
            slots = subwords(line[k : k + STRIDE + GRAMS[-1] - 1])
            total += np.take(self.table, slots, axis=0).sum(axis=0, dtype=np.float64)
            n += len(slots)
        return total / max(n, 1)

    def odds(self, averages: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; subwords that training never saw speak for all languages alike."""
        known = averages[:, -1:]
        return known * _softmax(averages[:, :-1] / self.temperature) + (1 - known) / len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``UNKNOWN`` and 0 for a text without letters, or if no language was learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        odds = self.odds(self.average(text)[None])[0]
        return self.languages[int(odds.argmax())], float(odds.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 0.5, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit the embeddings and the softmax; every fifth text only calibrates.

    The threshold rejects at most the share
    ``rejected`` of the calibration texts, and never a language that has
    better than even odds.
    """
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    of = np.array([languages.index(x) for x in labels], int)
    bags = [np.unique(subwords(_letters(t)), return_counts=True) for t in texts]
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    vectors, seen = np.zeros((SLOTS, width), np.float32), np.zeros(SLOTS, bool)
    for k in np.flatnonzero(~held):
        seen[bags[k][0]] = True
    vectors[seen] = rng.normal(0, 0.1, (int(seen.sum()), width))
    out = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    order, steps, step = np.flatnonzero(~held), epochs * int((~held).sum()), 0
    for _ in range(epochs):
        rng.shuffle(order)
        for k in order:
            slots, counts = bags[k]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ vectors[slots]
            error = _softmax(mean @ out)
            error[of[k]] -= 1
            now = rate * (1 - step / steps)
            back = out @ error
            out -= now * np.outer(mean, error)
            vectors[slots] -= (now * len(slots) ** 0.5 * share)[:, None] * back
            step += 1
    model = LanguageModel(languages, np.column_stack([vectors @ out, seen]).astype(np.float32), 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else np.arange(len(texts))
    averages = np.array([model.average(texts[k]) for k in check])

    def loss(temperature: float) -> float:
        model.temperature = float(temperature)
        return -np.log(np.maximum(model.odds(averages)[np.arange(len(check)), of[check]], 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    model.threshold = float(min(0.5, np.quantile(model.odds(averages).max(axis=1), rejected)))
    return model


def train_on(labelled: DataFrame, per_language: int = 1000, key: str = "doc_id") -> LanguageModel:
    """Train on at most ``per_language`` texts of each language, chosen by a hash of their key.

    ``labelled`` has ``key``, ``text`` and ``lang``; rows with a null text or
    language are left out. The sample is the only part of the corpus that the
    driver sees, and its size does not grow with the corpus. An empty table
    gives a model that knows no language; one without any label is an error.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts and labelled.isEmpty():
        return LanguageModel([], np.zeros((SLOTS, 1), np.float32), 1.0, 0.0)
    if not counts:
        raise ValueError("no labelled text to learn from")
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, 2 * per_language / n) * 1_000_000))))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("_draw", key, F.xxhash64("text")))
    rows = known.withColumn("_draw", draw).where(F.col("_draw") < share[F.col("lang")]).withColumn("_n", first).where(F.col("_n") <= per_language)
    sample = rows.select("text", "lang", "_draw", key).toPandas().sort_values(["_draw", key, "lang"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` and ``lang_accepted`` for each whole text.

    Texts that are null or have no letter get ``UNKNOWN`` and are not accepted.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = in_small_batches(docs).withColumn("_found", predict(text))
    return found.withColumns({
        "lang_pred": F.col("_found.lang"),
        "lang_score": F.col("_found.score"),
        "lang_accepted": (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= model.threshold),
    }).drop("_found")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, by a model trained on the others' labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = train_on(docs.where(~held_out()))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
