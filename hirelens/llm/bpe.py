"""Byte-level BPE encoding and decoding with a rank file.

A text is split by a pattern into pre-tokens.  Inside each one the adjacent
pair with the lowest rank is merged, leftmost first, until no pair has a rank.
A segment tree over the byte positions holds the lowest (rank, position) of
each range, so a merge reads the root and updates the three points that
changed.  The pre-tokens of a batch are worked on together: each is a row of
the arrays below, and one step merges one pair in every row.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import numpy as np
import regex
from pyspark.sql import DataFrame

from hirelens.llm.texts import per_text

#: How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NONE = np.iinfo(np.int64).max
POSITION_BITS = 32
#: Pre-tokens whose ids are remembered, and array cells worked on at once.
REMEMBERED, CELLS = 1_000_000, 1 << 18


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the multilingual one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Codec:
    """Encodes and decodes texts by one set of ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.known: dict[str, bytes] = {}

    def keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """(rank, position) of merging two tokens as one number; NONE if they don't merge."""
        if not len(self.pairs):
            return np.full(np.broadcast(left, right).shape, NONE)
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self.merged[found] << POSITION_BITS | position, NONE)

    def merge(self, tokens: np.ndarray) -> None:
        """Merge every row of ``tokens`` in place; -1 marks cells without a token.

        The number of columns is a power of two, and each row starts with its
        tokens.  Cells are addressed in the flattened arrays.
        """
        rows, width = tokens.shape
        at = np.arange(width)
        # One more column, so that a row's end has a cell to point to.
        after = np.tile(np.r_[at + 1, width], (rows, 1))
        before = np.tile(np.r_[-1, at], (rows, 1))
        cells = np.concatenate([tokens, np.full((rows, 1), -1)], axis=1)
        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:] = self.keys(cells[:, :-1], cells[:, 1:], at)
        level = width
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2
        cell, nxt, prv, node = cells.reshape(-1), after.reshape(-1), before.reshape(-1), tree.reshape(-1)
        live = np.arange(rows)
        while True:
            best = node[live * 2 * width + 1]
            live, best = live[best < NONE], best[best < NONE]
            if not len(live):
                break
            row, root = live * (width + 1), live * 2 * width
            left = best & ((1 << POSITION_BITS) - 1)
            right = nxt[row + left]
            end = nxt[row + right]
            cell[row + left], cell[row + right] = best >> POSITION_BITS, -1
            nxt[row + left], prv[row + end] = end, left
            first = prv[row + left]
            point = np.maximum(first, 0)
            changed = [(right, np.full(len(live), NONE)),
                       (left, self.keys(cell[row + left], cell[row + end], left)),
                       (point, np.where(first < 0, node[root + width + point],
                                        self.keys(cell[row + point], cell[row + left], point)))]
            for position, key in changed[:2]:
                node[root + width + position] = key
            # Without a left neighbour the third point is the first cell, which may just have been set.
            position, key = changed[2]
            node[root + width + position] = np.where(first < 0, node[root + width + position], key)
            for position, _ in changed:
                up = (position + width) >> 1
                while up[0]:
                    node[root + up] = np.minimum(node[root + 2 * up], node[root + 2 * up + 1])
                    up = up >> 1
        tokens[:] = cells[:, :-1]

    def learn(self, words: set[str]) -> None:
        """Work out the ids of pre-tokens and remember them."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((word, raw))
        for width, items in by_width.items():
            step = max(1, CELLS // width)
            for part in (items[i:i + step] for i in range(0, len(items), step)):
                raw = np.frombuffer(b"".join(x[1] for x in part), np.uint8)
                lengths = np.array([len(x[1]) for x in part])
                filled = np.arange(width) < lengths[:, None]
                tokens = np.full((len(part), width), -1)
                tokens[filled] = self.byte_ids[raw]
                self.merge(tokens)
                kept = tokens >= 0
                ids, ends = tokens[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for (word, _), start, end in zip(part, [0, *ends], ends):
                    self.known[word] = ids[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*pieces) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(content: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
    """The codec of a rank file's content, built once in each Python worker."""
    return Codec(parse_ranks(content), pattern)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each document's token ids and the bytes that they decode to.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers) and
    decoded (binary).  A NULL or empty text has no ids.
    """
    def digest(texts):
        own = codec(ranks)
        return [(ids, own.decode(ids)) for ids in own.encode(texts)]

    return per_text(docs, digest, "ids binary, decoded binary")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """What ``encode_documents`` gives, as counts and SHA-256 digests.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    def digest(texts):
        own = codec(ranks)
        return [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest())
                for ids in own.encode(texts)]

    return per_text(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
