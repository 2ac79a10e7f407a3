"""Token ids of whole texts by way of their distinct words, and a bounded memory of words seen."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a task remembers. Twice as many can be held for a while.
REMEMBERED = 150_000
#: Distinct words that are encoded at a time. Cutting them up takes many times their own memory.
WORDS = 20_000
#: Characters on whose classes and lower case all Unicode versions agree, all of them in composed form.
USUAL = "!-~¡-¬®-įı-ɏ"


class Memory:
    """Results for recent keys: when it is full, the less recent half is dropped."""

    def __init__(self, size: int = REMEMBERED):
        self.size, self.recent, self.before = size, {}, {}

    def all(self, keys: Iterable, make: Callable) -> list:
        """The result of ``make`` for each of ``keys``, in their order.

        ``make`` is not kept: as a method of the memory's owner it would tie
        both into a cycle, and the next task would start with the words of the
        last one still held.
        """
        recent = self.recent
        try:
            return [recent[k] for k in keys]
        except KeyError:
            pass
        missing = {k for k in keys if k not in recent}
        if len(recent) + len(missing) > self.size:
            self.before, self.recent = recent, {}
            recent, missing = self.recent, set(keys)
        before = self.before
        for k in missing:
            known = before.get(k)
            recent[k] = make(k) if known is None else known
        return [recent[k] for k in keys]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def flat(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of a large string or binary array without nulls in one piece, and where each value starts and the last ends."""
    starts = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return values.buffers()[2][int(starts[0]) : int(starts[-1])], starts - starts[0]


class WordTokens:
    """Encodes texts with a lower-casing BPE tokenizer that drops white space and marks word ends.

    The ids of a text are those of its words, one after the other, so each
    distinct word of many texts is encoded once. Only ASCII white space divides
    words here. Words of usual characters are cut into pieces by the
    tokenizer's own pattern, read from its file, and merged by a faster encoder
    that knows the same vocabulary: there the end of a piece is a space, which
    no piece contains. The tokenizer itself deals with all other words.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        pattern, letters = steps[0]["pattern"]["Regex"], r"[\p{L}]+|"
        end = spec["model"]["end_of_word_suffix"]
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"] or letters not in pattern or not end:
            raise ValueError(f"{path}: not a tokenizer that lower-cases, drops white space and marks word ends")
        latin = [chr(c) for c in range(0x250)]
        self.no_letters = re.compile(  # runs of letters are what remains between these pieces
            pattern.replace(letters, "")
            .replace(r"\p{L}", "".join(c for c in latin if c.isalpha()))
            .replace(r"\p{N}", "".join(c for c in latin if c.isnumeric()))
        )
        self.special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "$^"
        bytes_of, ranks = byte_letters(), {}
        for token, number in spec["model"]["vocab"].items():
            stem = token.removesuffix(end) or token
            if all(c in bytes_of for c in stem):
                ranks[bytes(bytes_of[c] for c in stem) + (b" " if stem != token else b"")] = number
        self.border = 1 + max([*ranks.values(), *(t["id"] for t in spec["added_tokens"])])
        ranks[b"\n"] = self.border  # stands between words
        self.merger = Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={})

    def _usual(self, words: pa.Array) -> pa.Array:
        """Ids of words of usual characters."""
        lines = flat(pc.binary_join_element_wise(words, *pa.array(["", "\n"], pa.large_string())))[0].to_pybytes().decode().lower()
        lines = self.no_letters.sub(r" \g<0> ", lines).replace("\n", " \n")
        ids = self.merger.encode_to_numpy(lines, disallowed_special=()).astype("<u4", copy=False)
        ends = np.flatnonzero(ids == self.border)
        starts = np.concatenate([[0], 4 * (ends - np.arange(len(ends)))]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(starts), pa.py_buffer(ids[ids != self.border])])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each of ``texts`` as little-endian unsigned 32-bit numbers; none for a null."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded, lengths = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        del split  # as large as the texts
        words = coded.dictionary
        if not len(words):
            return [b""] * len(texts)
        odd = pc.or_(pc.invert(pc.match_substring_regex(words, f"^[{USUAL}]*$")), pc.match_substring_regex(words, self.special))
        usual = pc.if_else(odd, pa.scalar("", pa.large_string()), words)
        ids = pa.concat_arrays([self._usual(usual.slice(k, WORDS)) for k in range(0, len(usual), WORDS)])
        if pc.any(odd).as_py():
            found = self.tokenizer.encode_batch(words.filter(odd).to_pylist(), add_special_tokens=False)
            ids = pc.replace_with_mask(ids, odd, pa.array([np.array(f.ids, "<u4").tobytes() for f in found], pa.large_binary()))
        data, starts = flat(ids.take(coded.indices))
        ends = starts[np.cumsum(lengths)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The encoder for the tokenizer file ``path``, kept for the next tasks of a worker."""
    return WordTokens(path)
