import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from tillroll.llm import resampling
from tillroll.llm.resampling import RunBuckets, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_hand(docs, target, percent=5, least=20):
    """The draw, one document and one feature after the other."""
    s, t = Counter(b for _, x in docs for b in features(x)[1]), Counter(b for x in target for b in features(x)[1])
    total = [sum(c.values()) + 10000 for c in (s, t)]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1])))
    rows = {}
    for k, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n]
    able = sorted((k for k, r in rows.items() if r[4] >= least), key=lambda k: (-rows[k][2], k))
    for place, k in enumerate(able[: percent * len(able) // 100]):
        rows[k][3] = place + 1
    return {k: tuple(r[:4]) for k, r in rows.items()}


# made-up texts: odd separators, capitals beyond ASCII, a word longer than the checksum tables reach
ODD = [None, "", " \n\t!", "One", "ÉTÉ Été Iİ 9lives don't stop", "x" * 70 + " " + "yz" * 50 + " end", "a b c\x00d \U0001f600 e", "Zed zed ZED zed " * 9]


def test_buckets_of_odd_texts_equal_those_cut_by_hand(monkeypatch):
    for portion in (1 << 20, 7):
        monkeypatch.setattr(resampling, "PORTION", portion)  # the second size cuts the texts often
        texts = [text or "" for text in ODD]
        counts, found = RunBuckets().of(texts)
        for text, n, buckets in zip(texts, counts, found, strict=True):
            want = features(text)
            assert n == want[0] and Counter(buckets.tolist()) == Counter(want[1])


def test_the_draw_equals_the_one_by_hand(spark):
    docs = [(k, f"word{k % 7} " * (k % 50) + ODD[k % 8] if ODD[k % 8] else ODD[k % 8]) for k in range(400)]
    docs += [(1000 + k, "the same long text of a group of copies " * 4) for k in range(150)]  # made-up copies
    target = [None, "word3 word3 word3 word3", "stop zed"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rank", "'x' AS weight")
    for percent in (5, 100):
        got = {r["doc_id"]: tuple(r)[1:] for r in resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()}
        assert got == by_hand(docs, target, percent)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "b " * 30), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, docs).collect() == []
    assert [r["n_features"] for r in resample(docs, none).orderBy("doc_id").collect()] == [87, 0]
