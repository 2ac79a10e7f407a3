import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import words
from tillroll.llm.packing import best_fit, pack_documents, pack_lengths
from tillroll.llm.words import WordTokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def fewest(lengths, capacity):
    """The true optimum, by trying every place for every piece."""
    best, bins = len(lengths), []

    def place(k):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[k] <= capacity:
                bins[j] += lengths[k]
                place(k + 1)
                bins[j] -= lengths[k]
        bins.append(lengths[k])
        place(k + 1)
        bins.pop()

    lengths = sorted(lengths, reverse=True)
    place(0)
    return best


@pytest.mark.parametrize("seed", range(25))
def test_few_pieces_are_packed_optimally(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 20) for _ in range(9)]
    found = pack_lengths(Counter(lengths), 20)
    placed = Counter()
    for times, filling in found:
        assert times > 0 and sum(filling) <= 20
        placed.update({k: n * times for k, n in Counter(filling).items()})
    assert placed == Counter(lengths)
    assert sum(n for n, _ in found) == fewest(lengths, 20)


def test_the_search_beats_best_fit_where_that_wastes_space():
    counts = Counter({6: 200, 7: 200, 10: 200, 11: 200, 3: 400})
    used = lambda found: sum(n for n, _ in found)
    assert used(pack_lengths(counts, 20)) == used(pack_lengths(counts, 20, steps=4000)) <= used(best_fit(counts, 20))


def test_lengths_beyond_the_capacity_are_refused():
    with pytest.raises(ValueError):
        pack_lengths(Counter({21: 1}), 20)


def test_words_are_encoded_as_whole_texts():
    rng, words = random.Random(5), WordTokens(TOKENIZER)
    texts = ["", "Don't STOP, we'll see 1234!!", "İstanbul ΣΑΣ É é 　x\x1cy", "a<|endoftext|>b <|startoftext|>", "  ½ ² ß\n\n", None, "'same ''s x²y3", "qz" * 50_000]
    texts += ["".join(rng.choices("aethsn ÉñßÅ'.,!3²\t中\u0301", k=60)) for _ in range(2000)]
    assert [memoryview(ids).cast("I").tolist() for ids in words.encode(pa.array(texts))] == [
        words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
    ]
    assert words.encode(pa.array([], pa.string())) == [] and words.encode(pa.array([None, " "])) == [b"", b""]


def test_every_entry_of_the_vocabulary_is_encoded_as_itself():
    """Both encoders then agree on all texts: merges inside a piece happen as if it stood alone."""
    words = WordTokens(TOKENIZER)
    ends = {k: n for k, n in words.tokenizer.get_vocab().items() if k.endswith("</w>") and k != "</w>"}
    assert len(ends) > 20_000
    for token, number in ends.items():
        assert [t.id for t in words.tokenizer.model.tokenize(token.removesuffix("</w>"))] == [number]


def test_documents_are_whole_and_sequences_full(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("one two three stone unusually".split()) for _ in range(rng.choice([0, 5, 30, 200]))) for _ in range(300)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(7, texts[7], "again"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence string").repartition(7)
    found = pack_documents(docs, TOKENIZER, capacity=64).collect()
    words, want, got, places = WordTokens(TOKENIZER), Counter(), defaultdict(list), defaultdict(list)
    for (key, _, _), ids in zip(rows, words.encode(pa.array([text for _, text, _ in rows]))):
        ids += bytes(4)
        want.update((key, k // 256, k // 4, ids[k : k + 256]) for k in range(0, len(ids), 256))
    assert Counter((r["doc_id"], r["piece"], r["start"], bytes(r["ids"])) for r in found) == want
    for r in found:
        assert r["length"] == len(r["ids"]) // 4
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-sum(r["length"] for r in found) // 64) + 1
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_words_are_encoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(words, "WORDS", 100)
    encoder, sizes = WordTokens(TOKENIZER), []
    monkeypatch.setattr(encoder, "_usual", lambda part, encode=encoder._usual: sizes.append(len(part)) or encode(part))
    texts = [" ".join(f"word{k % 700} {k}" for k in range(n)) for n in (1000, 0, 50)] + ["\u4e2d\u6587 caf\u00e9"]  # made up for this test
    expected = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts)) == expected
    assert max(sizes) == 100 and sum(sizes) > 1700
