"""Exact token counts at every prefix of a text, for budgets without encoding again.

Byte-pair encoding has one last token for every prefix of a word: the one whose
pair with the token before it encodes to just these two. The count at a prefix
is therefore one more than the count where its last token begins, and a single
pass over a word gives the counts at all its prefixes.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.prefix_tokens import PrefixTable
from tillroll.llm.tables import in_small_batches, read_table
from tillroll.llm.words import REMEMBERED, USUAL, Memory, byte_letters

#: Bytes of a word's beginning whose counts are kept for other words that begin alike.
STEM = 8
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# texts of other characters are cut by the tokenizer itself
_USUAL = regex.compile(rf"[\s{USUAL}]*+", regex.ASCII)


class PrefixCounter:
    """Token counts at all prefixes, for a byte-level BPE tokenizer given as a ``.json`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        of = byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ids = {w: k for w, k in spec["model"]["vocab"].items() if w not in self.special}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids do not follow the order of the merges")
        self.tokens = {bytes(of[c] for c in w): k for w, k in ids.items()}
        self.longest = max(map(len, self.tokens))
        # the same merges in a form that encodes a short piece without further overhead
        self.encode_piece = tiktoken.Encoding("pieces", pat_str=r"\S+|\s+", mergeable_ranks=self.tokens, special_tokens={})._core_bpe.encode_single_piece
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        names = {k: w for w, k in self.tokens.items()}
        self.table = PrefixTable(self.tokens, lambda a, b: self.encode_piece(names[a] + names[b]) == [a, b])
        self.stems = Memory(REMEMBERED // 4)
        self.steps = Memory(2 * REMEMBERED)
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def _joins(self, a: bytes, b: bytes) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are encoded together."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            known = self.pairs[a, b] = self.encode_piece(a + b) == [self.tokens[a], self.tokens[b]]
        return known

    def word_counts(self, word: bytes) -> list[int]:
        """Token counts at every byte prefix of one word, from 1 byte on."""
        last, counts = self.stems.all((word[:STEM],), self._stem)[0] if len(word) > STEM else ([b""], [0])
        return self._extend(word, list(last), list(counts))[1][1:]

    def _stem(self, stem: bytes) -> tuple[list[bytes], list[int]]:
        return self._extend(stem, [b""], [0])

    def _extend(self, word: bytes, last: list[bytes], counts: list[int]) -> tuple[list[bytes], list[int]]:
        """Go on from the prefixes of ``word`` whose last tokens and counts are known to all of them."""
        tokens, pairs = self.tokens, self.pairs
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in tokens and (not start or pairs.get((last[start], token)) or self._joins(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return last, counts

    def _word_steps(self, word: str) -> bytes:
        """Change of the count at each character of a word, as signed bytes."""
        data = word.encode()
        if word[0] == "'" and len(word) > 2 and word[1] != "'":  # before its end, 're is a quote and a letter
            counts = [1, *(1 + c for c in self.word_counts(data[1:-1])), len(self.tokenizer.encode(word, add_special_tokens=False).ids)]
        else:
            counts = self.word_counts(data)
        if len(data) != len(word):  # a character ends where the next byte does not continue it
            counts = [c for c, after in zip(counts, [*data[1:], 0]) if after & 0xC0 != 0x80]
        return bytes([(c - before) & 0xFF for before, c in zip([0, *counts], counts)])

    def _words(self, text: str) -> list[str]:
        if _USUAL.fullmatch(text):
            return _WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_steps(self, text: str) -> list[bytes]:
        return self.steps.all(self._words(text), self._word_steps)

    def all_prefix_steps(self, texts: list[str | None]) -> list[bytes]:
        """:meth:`prefix_steps` of each text; the new words of all of them are counted together."""
        cut = [self._words(t) if t and not (self.cut and self.cut.search(t)) else None for t in texts]
        recent, before = self.steps.recent, self.steps.before
        new = {w: w.encode() for words in cut if words for w in words if w not in recent and w not in before and w[0] != "'"}
        counted = self.table.steps(new.values())
        found = {w: counted[e] for w, e in new.items() if e in counted}
        make = lambda w: found[w] if w in found else self._word_steps(w)
        return [self.prefix_steps(t) if words is None else b"".join(self.steps.all(words, make)) for t, words in zip(texts, cut)]

    def prefix_steps(self, text: str | None) -> bytes:
        """Change of the token count at each code point of ``text``, as signed bytes.

        Their running sum is the exact count at every prefix. A special token
        inside the text counts once, at its last character; until then its
        characters count as the ordinary text they are.
        """
        if not text:
            return b""
        if not self.cut or not self.cut.search(text):
            return b"".join(self._plain_steps(text))
        out, done, total = [], 0, 0
        for found in self.cut.finditer(text):
            before = text[done : found.start()]
            steps = b"".join(self._plain_steps(before)) if before else b""
            total = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
            # what the special token's first characters join with reaches back at most to the last white space
            back = max(before.rfind(c) for c in " \n\t\r") if before else -1
            back = max(back, 0)
            while back > 0 and before[back - 1].isspace():
                back -= 1
            fixed = self._count(before[:back])
            partial = [fixed + self._count(before[back:] + found[0][:k]) for k in range(1, len(found[0]))]
            out += [steps, np.diff([*partial, total + 1], prepend=total).astype(np.int8).tobytes()]
            done = found.end()
        return b"".join([*out, *self._plain_steps(text[done:])] if done < len(text) else out)

    def _count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def count_at(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` code points of a text, from its prefix steps."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix of a text that has at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def with_prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_steps`` (see :meth:`PrefixCounter.prefix_steps`) of each whole text.

    Null and empty texts have 0 tokens and no steps.
    """
    held: list[PrefixCounter] = []

    @F.arrow_udf("n_tokens long, token_steps binary")
    def counted(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(PrefixCounter(tokenizer))
        steps = held[0].all_prefix_steps(texts.to_pylist())
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(steps, pa.binary())], ["n_tokens", "token_steps"])

    return in_small_batches(docs).withColumn("_counted", counted(text)).withColumns({"n_tokens": F.col("_counted.n_tokens"), "token_steps": F.col("_counted.token_steps")}).drop("_counted")


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = with_prefix_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
