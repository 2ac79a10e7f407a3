import os
import random

import pytest

from tillroll.llm.token_counts import PrefixCounter, count_at, longest_within, with_prefix_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(TOKENIZER)


# made-up and deliberately odd texts
TEXTS = ["we're <|endoftext|> ok  <|endoftext|>", "it's  they'll   x!!<|endoftext|>!!", "naïve 中文 \x85 a\x1cb　 ''re '", "\n\n\n  a\t b", "<|endoftext|>", "😀😀 don't", "   ", "'ll've 'd", "internationalisation" * 3]


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_has_the_count_of_the_tokenizer(counter, text):
    steps = counter.prefix_steps(text)
    want = [len(counter.tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
    assert [count_at(steps, k) for k in range(len(text) + 1)] == want


def test_random_letters(counter):
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice("the anditoughs'é. ") for _ in range(40))
        assert count_at(counter.prefix_steps(text), 40) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_longest_prefix_within_a_budget(counter):
    text = "A longer text, to be cut where the budget of tokens ends."
    steps = counter.prefix_steps(text)
    for budget in range(0, 20):
        fits = [k for k in range(len(text) + 1) if len(counter.tokenizer.encode(text[:k]).ids) <= budget]
        assert longest_within(steps, budget) == max(fits)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "three little words", 5)], "doc_id long, text string, n_tokens int")
    assert {r["doc_id"]: (r["n_tokens"], len(r["token_steps"])) for r in with_prefix_counts(docs, TOKENIZER).collect()} == {1: (0, 0), 2: (0, 0), 3: (3, 18)}
    assert with_prefix_counts(docs.limit(0), TOKENIZER).count() == 0
