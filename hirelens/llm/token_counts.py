"""Counting the tokens of a unigram vocabulary without encoding every word.

A unigram tokenizer takes the cheapest way to cut a word into vocabulary
pieces.  The cost of reaching a byte depends only on the bytes before it, so
words are inserted into a trie and each node keeps its cost: words that share
a prefix share its scores.  The node where a word ends also gives its number
of tokens.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame

import regex

from hirelens.llm.bpe import SPLIT_PATTERN, parse_ranks
from hirelens.llm.texts import per_text

#: A cost's low bits count tokens, so of equally likely cuts the one with fewest tokens wins.
COUNT_BITS = 32
#: Trie nodes and words that are remembered.
NODES, WORDS = 2_000_000, 1_000_000
#: Bytes of a word that get a node; what follows in a longer one is scored, but not kept.
SHARED = 256


def zipf_costs(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Costs of pieces under Zipf's law: the log of a piece's place, in millionths, plus one token."""
    return {piece: (round(1e6 * math.log(rank + 2)) << COUNT_BITS) + 1 for piece, rank in ranks.items()}


class Trie:
    """Prefixes seen so far with the cost of their cheapest cut.  ``costs`` must hold every single byte."""

    def __init__(self, costs: dict[bytes, int]):
        self.costs, self.longest = costs, max(map(len, costs))
        self.endings = {piece[i:] for piece in costs for i in range(len(piece))}
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best = [0]

    def cheapest(self, word: bytes, end: int, before: list[int]) -> int:
        """The cost of reaching ``end``, from those of the places before it, the nearest last."""
        found = None
        for size in range(1, min(end, self.longest) + 1):
            part = word[end - size:end]
            if part not in self.endings:
                break
            piece = self.costs.get(part)
            if piece is not None and (found is None or before[-size] + piece < found):
                found = before[-size] + piece
        return found

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``; scores only the prefixes that no earlier word had."""
        node, path = 0, [0]
        for end, byte in enumerate(word[:SHARED], 1):
            child = self.children.get(node << 8 | byte)
            if child is None:
                child = self.children[node << 8 | byte] = len(self.best)
                self.best.append(self.cheapest(word, end, path))
            node = child
            path.append(self.best[node])
        for end in range(SHARED + 1, len(word) + 1):
            path.append(self.cheapest(word, end, path))
            if len(path) > 8 * self.longest:
                del path[:-self.longest]
        return path[-1] & ((1 << COUNT_BITS) - 1)


class Counter:
    def __init__(self, costs: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.trie, self.split, self.known = Trie(costs), regex.compile(pattern).findall, {}

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(pre-tokens, tokens) of each text."""
        pieces = [self.split(text) for text in texts]
        if len(self.known) > WORDS:
            self.known.clear()
        for word in set().union(*pieces) - self.known.keys():
            if len(self.trie.best) > NODES:
                self.trie.clear()
            self.known[word] = self.trie.count(word.encode())
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in pieces]


@functools.lru_cache(maxsize=2)
def counter(content: bytes) -> Counter:
    return Counter(zipf_costs(parse_ranks(content)))


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Words and unigram tokens of every document under the vocabulary of a rank file.

    Returns doc_id, n_pretokens and n_tokens.  A NULL or empty text has none.
    Repeated rows all stay.
    """
    return per_text(docs, lambda texts: counter(ranks).count(texts), "n_pretokens long, n_tokens long")
