import random

import pytest

from tillroll.llm import decontamination
from tillroll.llm.decontamination import ItemIndex, find_leaks, split_items, words_of

RNG = random.Random(9)
VOCABULARY = ["the", "of", "and", "to"] * 10 + ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(3000)]
ITEMS = [(k, " ".join(RNG.choices(VOCABULARY, k=RNG.randint(8, 40))), " ".join(RNG.choices(VOCABULARY, k=5))) for k in range(150)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_search_finds_what_scoring_every_item_finds():
    index = ItemIndex(ITEMS)
    words = words_of(f"{prose(150)} {ITEMS[3][1]} {ITEMS[3][2]} {prose(70)} {' '.join(ITEMS[8][1].split()[:-2])}")
    found = {(start, item): score for start, item, score in index.search(words)}
    gains = [{t: g for post in index.postings for t, of in post.items() for k, g in of if k == item} for item in range(len(ITEMS))]
    for start in range(0, max(1, len(words) - index.step), index.step):
        there = {index.terms[w] for w in words[start : start + 2 * index.step] if w in index.terms}
        for item, gain in enumerate(gains):
            score = sum(g for t, g in gain.items() if t in there)
            if score >= decontamination.MIN_SCORE:
                assert found.pop((start, item)) == pytest.approx(score)
    assert not found


@pytest.mark.parametrize("size", [decontamination.ITEMS_PER_INDEX, 40])
def test_leaks_are_found_and_clean_documents_are_not(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", size)
    whole = lambda k: f"{ITEMS[k][1].upper()}, {ITEMS[k][2]}!"
    rows = [(k, f"{prose(RNG.randint(0, 400))} {whole(k)} {prose(90)}") for k in range(100)] + [(k, prose(300)) for k in range(100, 200)]
    rows += [(200, ITEMS[5][1]), (201, None), (202, ""), (203, whole(1) + whole(2)), (None, whole(4)), (5, whole(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score")
    items = spark.createDataFrame([*ITEMS, (900, None, ""), (None, "no number", "here")], "item_id long, question string, answer string")
    found = sorted(((r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()), key=str)
    assert found == sorted([*((k, k) for k in range(100)), (203, 1), (203, 2), (None, 4), (5, 5)], key=str)
    assert find_leaks(docs.limit(0), items).count() == 0 == find_leaks(docs, items.limit(0)).count()


def test_the_last_sentence_is_the_answer(spark):
    rows = [(1, "What is it? It is this."), (2, "one part"), (3, None), (4, "a line\nthe answer\n")]
    got = {r["item_id"]: (r["question"], r["answer"]) for r in split_items(spark.createDataFrame(rows, "item_id long, text string")).collect()}
    assert got[1] == ("What is it?", "It is this.") and got[2] == ("one part", "") and got[3][0] is None and got[4] == ("a line\n", "the answer")


@pytest.mark.parametrize("between", ["", "Answer:", "A) stone B) river C) cloud D) none of these. The right choice is", prose(40)])
@pytest.mark.parametrize("before", [0, 20, 45, 70, 95, 120])
def test_words_may_stand_between_question_and_answer(between, before):
    draw = lambda n: " ".join("".join(RNG.choices("ijklmnop", k=6)) for _ in range(n))  # no words of the prose
    items = [(1, draw(11), draw(4)), (2, draw(9), draw(1)), (3, draw(3), draw(5)), (4, draw(30), draw(12))]
    index = ItemIndex(items)
    for key, question, answer in items:
        assert [k for k, *_ in index.leaks(f"{prose(before)} {question} {between} {answer} {prose(90)}")] == [key]
        assert not index.leaks(f"{prose(before)} {question} {between} {prose(90)}")


def test_an_item_of_few_words_must_stand_together():
    index = ItemIndex([(1, "Why not?", "Because.")])
    assert index.leaks("He asked: why not? Because.") and not index.leaks("Why not go, she said, because it rains")
