"""Token counts at all prefixes of many words at once.

Tokens encode a string exactly if each two neighbours stay as they are when
only they are encoded. So the last token of a prefix is the one that goes with
the last token of the prefix before it, and one pass over the places of a word
gives the counts at all of them. Here the pass goes over all new words of one
length together, in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Bytes of the longest words that are encoded together; there are few longer ones.
LONGEST = 32
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SLOT = np.uint64(44)


class PrefixTable:
    """Token counts at all prefixes, for ``tokens`` given as their bytes and ids.

    ``stay(a, b)`` says whether tokens ``a`` and ``b`` stay apart when they
    are encoded as one string. Its answers are remembered, so it is asked
    rarely. Strings are compared by 64-bit hashes.
    """

    def __init__(self, tokens: dict[bytes, int], stay: Callable[[int, int], bool]):
        self.stay = stay
        self.powers = np.array([pow(int(_BASE), k, 2**64) for k in range(LONGEST + 1)], np.uint64)
        found = []
        for name, token in tokens.items():
            if len(name) <= LONGEST:
                code = 0
                for s in name:
                    code = (code * int(_BASE) + s + 1) & (2**64 - 1)
                found.append((code, token))
        found.sort()
        self.codes, self.ids = np.array([c for c, _ in found], np.uint64), np.array([t for _, t in found], np.int64)
        self.slots = np.zeros(1 << 20, bool)
        self.slots[(self.codes * _MIX) >> _SLOT] = True
        self.pairs, self.answers = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """The token with each hash, or -1."""
        found = np.full(len(codes), -1, np.int64)
        maybe = np.flatnonzero(self.slots[(codes * _MIX) >> _SLOT])
        at = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
        found[maybe] = np.where(self.codes[at] == codes[maybe], self.ids[at], -1)
        return found

    def _stay(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = (a << 24) + b
        at = (pairs.astype(np.uint64) * _MIX) >> _SLOT
        answers, unknown = self.answers[at], np.flatnonzero(self.pairs[at] != pairs)
        if len(unknown):
            new, of = np.unique(pairs[unknown], return_inverse=True)
            found = np.array([self.stay(p >> 24, p & 0xFFFFFF) for p in new.tolist()])
            answers[unknown] = found[of]
            at = (new.astype(np.uint64) * _MIX) >> _SLOT
            at, first = np.unique(at, return_index=True)  # a later pair may take over the place of an earlier one
            self.pairs[at], self.answers[at] = new[first], found[first]
        return answers

    def counts(self, symbols: np.ndarray) -> np.ndarray:
        """Token counts at each prefix of words given as rows of bytes."""
        n, size = symbols.shape
        hashes = np.zeros((size + 1, n), np.uint64)
        for k in range(size):
            hashes[k + 1] = hashes[k] * _BASE + symbols[:, k].astype(np.uint64) + np.uint64(1)
        last, count = np.zeros((size + 1, n), np.int64), np.zeros((size + 1, n), np.int16)
        for end in range(1, size + 1):
            rows = np.arange(n)  # words whose last token up to here is not found yet
            for start in range(end):
                token = self._find(hashes[end][rows] - hashes[start][rows] * self.powers[end - start])
                hit = np.flatnonzero(token >= 0)
                if start and len(hit):
                    hit = hit[self._stay(last[start][rows[hit]], token[hit])]
                if len(hit):
                    last[end][rows[hit]], count[end][rows[hit]] = token[hit], count[start][rows[hit]] + 1
                    rows = np.delete(rows, hit)
                    if not len(rows):
                        break
        return count[1:].T

    def steps(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Change of the count at each character of the words of up to ``LONGEST`` bytes, as signed bytes."""
        found = {}
        for group, symbols in by_length(words):
            counts = self.counts(symbols)
            # a character ends where the next byte does not continue it
            ends = np.concatenate([symbols[:, 1:] & 0xC0 != 0x80, np.ones((len(group), 1), bool)], axis=1)
            flat, sizes = counts[ends], ends.sum(axis=1)
            first = np.cumsum(sizes) - sizes
            steps = np.diff(flat, prepend=0)
            steps[first] = flat[first]
            data, first = steps.astype(np.int8).tobytes(), first.tolist()
            found.update(zip(group, (data[a:b] for a, b in zip(first, [*first[1:], len(data)]))))
        return found


def by_length(words: Iterable[bytes], most: int = 20_000) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of up to ``LONGEST`` bytes, those of one length together, as bytes and as rows of numbers."""
    groups: dict[int, list[bytes]] = {}
    for word in words:
        if 0 < len(word) <= LONGEST:
            groups.setdefault(len(word), []).append(word)
    for size, group in groups.items():
        for k in range(0, len(group), most):
            part = group[k : k + most]
            yield part, np.frombuffer(b"".join(part), np.uint8).reshape(-1, size)
