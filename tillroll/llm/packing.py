"""Pack tokenised documents into as few fixed-size sequences as possible.

Bin completion: take the largest piece left, list the undominated ways to fill
the space beside it, and branch over them, cutting branches whose waste can no
longer beat the best packing known. Pieces of one length are interchangeable,
so the search runs on counts by length and places many equal fillings at once.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.tables import bucket_count, in_small_batches, read_table, stored, with_position
from tillroll.llm.words import word_tokens

#: Times how many equal sequences are filled with which lengths, largest first.
Fillings = list[tuple[int, list[int]]]

#: Token ids that a task holds before it packs what it has.
HELD_TOKENS = 1_000_000
#: Bytes of texts that are tokenised together. More would save encoding some words again, but takes twenty times as much memory.
TEXT_BYTES = 2 << 20
#: Pieces, of up to a whole sequence each, that a task returns at a time.
PIECES = 250
#: Fillings tried beside each largest piece, and steps of the whole search.
BRANCHES, STEPS = 4, 4_000
SHIFT = 36


def completions(lengths: list[int], left: Counter, room: int, most: int = BRANCHES) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the pieces left, fullest first.

    ``lengths`` are the lengths still available, ascending. A filling is
    dominated if another one has, in place of some of its pieces, one longer
    piece that fits. Those are never built: each step takes the longest piece
    that leaves room for the rest, and only maximal fillings count. Fillings
    of up to three pieces are searched for an exact fit first; longer ones
    are completed greedily.
    """
    found: dict[tuple[int, ...], int] = {}

    def longest(limit: int, used: tuple[int, ...]) -> int:
        k = bisect_right(lengths, limit) - 1
        while k >= 0 and left[lengths[k]] <= used.count(lengths[k]):
            k -= 1
        return k

    def fill(used: tuple[int, ...], space: int, cap: int, depth: int) -> None:
        k = longest(min(space, cap), used)
        if k < 0:
            found.setdefault(used, space)
            return
        tried = 0
        while k >= 0 and tried < (16 if depth < 2 else 1):
            size = lengths[k]
            if left[size] > used.count(size):
                fill((*used, size), space - size, size, depth + 1)
                tried += 1
                if 0 in found.values():
                    return
            k -= 1

    fill((), room, room, 0)
    ranked = sorted(found, key=lambda f: (found[f], len(f), [-x for x in f]))
    return ranked[:most]


def best_fit(counts: Counter, capacity: int) -> Fillings:
    """Best-fit decreasing on counts by length, the first packing known to the search."""
    left, lengths, made = Counter(counts), sorted(k for k, n in counts.items() if n), []
    while lengths:
        filling, space = [], capacity
        while (k := bisect_right(lengths, space) - 1) >= 0:
            while k >= 0 and left[lengths[k]] <= filling.count(lengths[k]):
                k -= 1
            if k < 0:
                break
            filling.append(lengths[k])
            space -= lengths[k]
        times = min(left[x] // n for x, n in Counter(filling).items())
        made.append((times, filling))
        for x in filling:
            left[x] -= times
        lengths = [x for x in lengths if left[x]]
    return made


def pack_lengths(counts: Counter, capacity: int, steps: int = STEPS) -> Fillings:
    """Fill sequences of ``capacity`` with pieces given as counts by length.

    The search starts from the best-fit packing and ends as soon as a packing
    meets the lower bound, the total length over the capacity, or after
    ``steps`` steps with the best one found.
    """
    counts = Counter({k: n for k, n in counts.items() if n})
    if not counts:
        return []
    if min(counts) < 1 or max(counts) > capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    total = sum(k * n for k, n in counts.items())
    bound = max(-(-total // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    best = best_fit(counts, capacity)
    fewest = sum(n for n, _ in best)
    left, done, waste = Counter(counts), [], 0
    allowed = lambda: (fewest - 1) * capacity - total  # more waste cannot beat the best packing

    def options() -> Iterator[tuple[int, ...]]:
        lengths = sorted(k for k, n in left.items() if n)
        left[lengths[-1]] -= 1
        found = completions([k for k in lengths if left[k]], left, capacity - lengths[-1])
        left[lengths[-1]] += 1
        return iter([(lengths[-1], *f) for f in found])

    stack = [options()] if fewest > bound else []
    while stack and steps > 0 and fewest > bound:
        filling = next(stack[-1], None)
        if filling is None:
            stack.pop()
            if done:
                times, last = done.pop()
                waste -= times * (capacity - sum(last))
                for x in last:
                    left[x] += times
            continue
        steps -= 1
        times = min(left[x] // n for x, n in Counter(filling).items())
        if spare := capacity - sum(filling):
            times = min(times, (allowed() - waste) // spare)
            if times < 1:
                continue
        for x in filling:
            left[x] -= times
        done.append((times, list(filling)))
        waste += times * spare
        if any(left.values()):
            stack.append(options())
            continue
        if (made := sum(n for n, _ in done)) < fewest:
            best, fewest = list(done), made
        times, last = done.pop()
        waste -= times * (capacity - sum(last))
        for x in last:
            left[x] += times
    return best


def portions(batches: Iterator[pa.RecordBatch], size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``size`` bytes, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise each whole text, cut what is too long, and pack each task's pieces.

    Returns a row for each piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids`` (little-endian unsigned 32-bit), and the place that the piece has
    among its task's own sequences: ``sequence``, ``offset``, ``filled``.
    A task holds at most ``HELD_TOKENS`` ids beside one portion of documents;
    sequences that are not full are packed again with the next pieces.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("sequence", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("filled", T.LongType()),
    ])
    closing = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, at, held, tokens = word_tokens(tokenizer), TaskContext.get().partitionId() << SHIFT, {}, 0

        def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(found), PIECES):
                part = found[k : k + PIECES]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal at, tokens
            done, open_, before = [], {}, tokens
            for times, filling in pack_lengths(Counter({k: len(v) for k, v in held.items()}), capacity):
                filled = sum(filling)
                for _ in range(times):
                    offset = 0
                    for size in filling:
                        piece = held[size].pop()
                        if last or filled == capacity:
                            done.append((*piece, at, offset, filled))
                            tokens -= size
                        else:
                            open_.setdefault(size, []).append(piece)
                        offset += size
                    at += 1
            held.clear()
            held.update(open_)
            yield from rows(done)
            if not last and tokens > before // 2:
                yield from flush(True)

        arrow = pa.schema([pa.field(f.name, t) for f, t in zip(schema, (key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))])
        for batch in portions(batches):
            full = []
            for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                ids += closing
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    row = (name, piece, start // 4, len(part) // 4, part)
                    if len(part) == 4 * capacity:
                        full.append((*row, at, 0, capacity))
                        at += 1
                        if len(full) == PIECES:
                            yield from rows(full)
                            full = []
                    else:
                        held.setdefault(len(part) // 4, []).append(row)
                        tokens += len(part) // 4
            yield from rows(full)
            if tokens > HELD_TOKENS:
                yield from flush(False)
        yield from flush(True)

    key_type = to_arrow_type(docs.schema[key].dataType)
    return in_small_batches(docs).select(F.col(key), F.col(text)).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as can be found.

    A document is its token ids and then ``end_id``; a null text counts as
    empty. Only documents longer than a sequence are cut. Each task packs its
    own pieces. The sequences that remain short of the capacity, from all
    tasks, are then packed into each other in the same way: only their counts
    by length, at most ``capacity`` numbers, reach the driver.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset`` for each piece. Repeated rows are packed
    as often as they occur.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, key, text), "pieces")
    short = stored(pieces.where((F.col("filled") < capacity) & (F.col("offset") == 0)).select("sequence", "filled"), "short-sequences")
    counts = Counter({r["filled"]: r["count"] for r in short.groupBy("filled").count().collect()})
    places, first, used = [], 0, Counter()
    for times, filling in pack_lengths(counts, capacity):
        if len(filling) > 1:
            shift = 0
            for size, n in sorted(Counter(filling).items()):
                places.append((size, used[size], used[size] + times * n, n, first, shift))
                used[size] += times * n
                shift += size * n
            first += times
    if not places:
        return pieces.select(key, "piece", "start", "length", "ids", F.col("sequence").alias("sequence_id"), "offset")
    table = docs.sparkSession.createDataFrame(places, "filled long, low long, high long, n long, first long, shift long")
    buckets = bucket_count(sum(counts.values()))
    ranked = with_position(short, ["filled"], F.pmod(F.xxhash64("sequence"), F.lit(buckets)), ["sequence"], "rank")
    # at most one row for each length and kind of filling: bounded by the capacity, whatever the input
    merged = ranked.join(F.broadcast(table), "filled").where("rank >= low and rank < high").select(
        F.col("sequence").alias("_of"),
        (-1 - F.col("first") - F.floor((F.col("rank") - F.col("low")) / F.col("n"))).alias("_into"),
        (F.col("shift") + F.pmod(F.col("rank") - F.col("low"), F.col("n")) * F.col("filled")).alias("_shift"),
    )
    merged = stored(merged, "merged-sequences")  # mostly few: once their size is known, Spark need not shuffle the ids
    return pieces.join(merged, F.col("sequence") == F.col("_of"), "left").select(
        key, "piece", "start", "length", "ids",
        F.coalesce("_into", "sequence").alias("sequence_id"),
        (F.col("offset") + F.coalesce("_shift", F.lit(0))).alias("offset"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the packed 2048-token sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
