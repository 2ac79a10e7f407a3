import os

import pytest

from tillroll.llm.token_counts import PrefixCounter


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_counted_together_equal_words_counted_alone(counter):
    words = [*" the word's été naïve 北京 🙂🙂 x 1234567890 unbelievably Antidisestablishmentarianism \n\n ''' ''".split(" "), " the", "a" * 32, "ab" * 17, "\t \t", "é" * 16]
    found = counter.table.steps(w.encode() for w in words)
    assert found.keys() == {w.encode() for w in words if 0 < len(w.encode()) <= 32}
    for word in filter(None, words):
        encode = lambda text: len(counter.encode_piece(text.encode()))
        counts = [encode(word[: k + 1]) for k in range(len(word))]
        if word.encode() in found:
            steps = [b - 256 if b > 127 else b for b in found[word.encode()]]
            assert steps == [b - a for a, b in zip([0, *counts], counts)]


def test_texts_together_equal_texts_alone(counter):
    texts = [None, "", "It's the end<|endoftext|> of 'revisions', isn't it?", "dans la forêt  noire\n", "'x 'll ''", "東京 tower " * 50]
    assert counter.all_prefix_steps(texts) == [counter.prefix_steps(t) for t in texts]
