"""Find benchmark items inside training documents.

The items form a BM25 inverted index. Every passage of every document is a
query against it. Items lie in blocks, and for each term the index knows the
largest score it can add in each block; only blocks whose sum can reach the
threshold are scored, which skips nearly all of them. Items found that way are
then checked: their words must follow each other in the passage as in the
item, and both the question and the answer must be there. Other words, such as
the choices, may stand between the two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.tables import in_small_batches, read_table

K1, B = 1.2, 0.75
#: Items in one index. More items make more indexes, and every passage queries each of them.
ITEMS_PER_INDEX = 4096
BLOCKS = 64
#: Share of its own best possible score that an item must reach in a passage.
MIN_SCORE = 0.6
#: Share of the item's shingles of SHINGLE words, and of each part's words, that the passage must hold.
MIN_OVERLAP, SHINGLE = 0.8, 5
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` without ASCII punctuation."""
    return (text or "").lower().encode().translate(_PLAIN).split()


def _shingles(words: list[bytes], most: int) -> set[tuple[bytes, ...]]:
    """All runs of ``most`` words, or all of ``words`` if they are fewer."""
    size = min(most, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()


class ItemIndex:
    """BM25 index of test items, with the largest score of each term in each block of items."""

    def __init__(self, items: list[tuple[int, str, str]]):
        read = [(key, words_of(q), words_of(a)) for key, q, a in items]
        read = sorted((r for r in read if r[1] or r[2]), key=lambda r: (len(r[1]) + len(r[2]), r[0]))
        self.items, self.terms, per_item = read, {}, []
        of = [Counter(q + a) for _, q, a in read]
        found_in, mean = Counter(t for c in of for t in c), max(1.0, sum(len(q) + len(a) for _, q, a in read) / max(1, len(read)))
        for counts in of:
            size = K1 * (1 - B + B * sum(counts.values()) / mean)
            gains = {t: np.log(1 + (len(read) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + size) for t, n in counts.items()}
            whole = sum(gains.values())
            per_item.append({t: g / whole for t, g in gains.items()})
        self.terms = {t: k for k, t in enumerate(found_in)}
        self.size = -(-len(read) // BLOCKS) or 1
        self.most = np.zeros((len(self.terms), -(-len(read) // self.size)), np.float32)
        self.postings: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(self.most.shape[1])]
        for k, gains in enumerate(per_item):
            block = k // self.size
            for term, gain in gains.items():
                t = self.terms[term]
                self.most[t, block] = max(self.most[t, block], gain)
                self.postings[block].setdefault(t, []).append((k, gain))
        #: Words of half a passage. Passages overlap by half, so each item fits into one, with
        #: as many words between question and answer as the longest item has.
        self.step = 2 * max([32, *(len(q) + len(a) for _, q, a in read)])

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Passage start, item and score of all items above the threshold in any passage of ``words``."""
        get, n = self.terms.get, len(self.terms)
        at = np.array([get(w, -1) for w in words], np.int64)
        places = np.flatnonzero(at >= 0)
        if not len(places):
            return
        half = places // self.step
        last = max(0, -(-len(words) // self.step) - 2)
        known = np.unique(np.concatenate([np.minimum(half, last) * n, np.maximum(half - 1, 0) * n]) + np.tile(at[places], 2))
        passage, term = np.divmod(known, n)
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        reach = np.add.reduceat(self.most[term], begins, axis=0)
        for row, block in zip(*np.nonzero(reach >= MIN_SCORE - 1e-4)):
            end = begins[row + 1] if row + 1 < len(begins) else len(term)
            scores: Counter = Counter()
            for t in term[begins[row] : end].tolist():
                for item, gain in self.postings[block].get(t, ()):
                    scores[item] += gain
            for item, score in scores.items():
                if score >= MIN_SCORE:
                    yield int(passage[begins[row]]) * self.step, item, float(score)

    def overlap(self, passage: list[bytes], item: int) -> tuple[float, float, float]:
        """Shares of the item's shingles, of its question's words and of its answer's words that ``passage`` has.

        Shingles lie within the question or within the answer. Those across
        both count only where ``passage`` has them, since it may hold the two
        parts apart. No shingles are compared when words of a part are missing.
        """
        _, question, answer = self.items[item]
        has = Counter(passage)
        share = lambda part: sum((Counter(part) & has).values()) / len(part) if part else 1.0
        asked, answered = share(question), share(answer)
        if min(asked, answered) < MIN_OVERLAP:
            return 0.0, asked, answered
        whole = question + answer
        there = {size: _shingles(passage, size) for size in {min(SHINGLE, len(part)) for part in (question, answer, whole)}}
        joined = _shingles(whole, SHINGLE) & there[min(SHINGLE, len(whole))]
        parts = [question, answer] if len(whole) >= SHINGLE else [whole]  # so few words are an item only together
        wanted = joined.union(*(_shingles(part, SHINGLE) for part in parts))
        return sum(s in there[len(s)] for s in wanted) / len(wanted), asked, answered

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float, float]]:
        """Items that ``text`` holds: key, best score, and the three shares of its best passage."""
        words, best = words_of(text), {}
        for start, item, score in self.search(words):
            shares = self.overlap(words[start : start + 2 * self.step], item)
            if min(shares) >= MIN_OVERLAP:
                best[item] = max(best.get(item, ()), (score, *shares))
        return sorted((self.items[k][0], *found) for k, found in best.items())


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All benchmark items found in each document.

    ``items`` has ``item_id``, ``question`` and ``answer``; either part may be
    null or empty, and items without any word are never found. It is split
    into indexes of ``ITEMS_PER_INDEX`` items, built one at a time. Returns
    ``key``, ``item_id``, ``score`` and the overlaps ``shingles``,
    ``question`` and ``answer``, a row for each document row and item. Clean
    documents have no row.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("item_id", T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in ("score", "shingles", "question", "answer"))])
    key_type = to_arrow_type(docs.schema[key].dataType)
    arrow = pa.schema([pa.field(key, key_type), pa.field("item_id", pa.int64()), *(pa.field(c, pa.float64()) for c in ("score", "shingles", "question", "answer"))])
    found = None
    parts = max(1, -(-items.count() // ITEMS_PER_INDEX))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part).select("item_id", "question", "answer").collect()
        index = ItemIndex([tuple(r) for r in rows if r["item_id"] is not None])

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(name.as_py(), *leak) for name, value in zip(*batch.columns) for leak in index.leaks(value.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in hits], f.type) for k, f in enumerate(arrow)], schema=arrow)

        hits = in_small_batches(docs).select(F.col(key), F.col(text)).mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    return found


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items with ``question`` and ``answer``: the last sentence or line of ``text`` is the answer."""
    last = r"(?s)^(.*[.?!:\n])\s*(\S.*?)\s*$"
    return benchmark.select(
        "item_id",
        F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
        F.regexp_extract("text", last, 2).alias("answer"),
    )


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how well it matches."""
    return find_leaks(read_table(spark, tables, "documents"), split_items(read_table(spark, tables, "benchmark")))
