"""Byte-level BPE encoding in linear time, and decoding.

The bytes of a text are mapped to Latin-1 characters, over which an
Aho-Corasick automaton finds the longest vocabulary entry at a position.  The
encoder takes it, or the longest of its beginnings that agrees with the entry
before, and steps back where none does.  Two neighbours agree when merging their joined bytes gives
just these two; a sequence whose neighbours all agree is the one that applying
the merges by rank produces.  Agreement is worked out once per pair and kept.
No entry is tried twice at a position, so the work is linear in the text, also
for a single word of a million characters.

Defined results: an empty text has no ids and decodes to no bytes; a null text
counts as empty.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from numbrew.llm.recent import Recent

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for Latin texts, in terms of the faster standard module.
LATIN_PATTERN = (
    SPLIT_PATTERN.replace(r"^\s\p{L}\p{N}", r"^\sA-Za-zªµºÀ-ÖØ-öø-ſ0-9²³¹¼-¾").replace(r"\p{L}", "[A-Za-zªµºÀ-ÖØ-öø-ſ]").replace(r"\p{N}", "[0-9²³¹¼-¾]")
)
#: Texts that it splits alike: white space is the plain one.
LATIN = re.compile(r"[\t\n\r\x20-\x7e¡-ſ]*")
#: Texts encoded at a time.
ROWS = 500


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}  # the two entries that an entry is merged from
        self.agreed = Recent(self.agree)
        reached = set()  # an entry that merging never reaches can't be in a result
        for token, rank in ranks.items():
            parts = self.merge(token, 2)
            if len(parts) == 2:
                self.halves[rank] = parts[0], parts[1]
            if len(parts) < 3:
                reached.add(token)
        self.finder = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # the longest entry that an entry begins with
        for token in reached:
            self.finder.add_word(token.decode("latin-1"), ranks[token])
            prefix = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in reached), None)
            if prefix:
                self.shorter[ranks[token]] = ranks[prefix]
        self.finder.make_automaton()
        self.most = max(map(len, reached), default=1)

    def merge(self, piece: bytes, most: int = 1) -> list[int]:
        """Ids by the definition: join the neighbours of lowest rank until none can be joined, or ``most`` are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > most:
            ranked = [(self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank > len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def agree(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring entries stay apart.

        Undoes the merges beside their border, the latest first.  The two
        entries that met there at any time must not have been next to merge.
        """
        ranks, tokens, halves = self.ranks, self.tokens, self.halves
        (left, right), before = pair, len(ranks) + 1
        while ranks.get(tokens[left] + tokens[right], before) >= before:
            if left in halves and (left > right or right not in halves):
                left, before = halves[left][1], left
            elif right in halves:  # of equal merges the left comes first, so the border's own would precede this one
                right, before = halves[right][0], right + 1
            else:
                return True
        return False

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, longest, shorter, agreed, tokens = piece.decode("latin-1"), self.finder.iter_long, self.shorter, self.agreed, self.tokens
        ids: list[int] = []
        at, most = 0, self.most
        while at < len(piece):
            # Neighbours that all agree are the one encoding of what lies before, so a position
            # is reached in one way only and none of its entries needs a second try.
            rank = next(longest(text[at : at + most]))[1]
            while rank is None or ids and not agreed[ids[-1], rank]:
                if rank is None:  # step back
                    rank = ids.pop()
                    at -= len(tokens[rank])
                rank = shorter.get(rank)
            ids.append(rank)
            at += len(tokens[rank])
        return ids


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return read_ranks(file.read())


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


@lru_cache(maxsize=2)
def _encoder(path: str):
    import regex

    bpe = ByteBpe(_ranks(path))

    def part_ids(part: str) -> bytes:
        ids = bpe.encode(part.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    return regex.compile(SPLIT_PATTERN), re.compile(LATIN_PATTERN), Recent(part_ids)


def encode_texts(texts: list[str], path: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    pattern, latin_pattern, ids = _encoder(path)
    parts = ((latin_pattern if LATIN.fullmatch(text) else pattern).findall(text) for text in texts)
    return [b"".join(map(ids.__getitem__, found)) for found in parts]


def decode_ids(ids: Iterable[bytes], path: str) -> list[bytes]:
    """The bytes that ids, as ``encode_texts`` gives them, stand for."""
    token = _tokens(path).__getitem__
    return [b"".join(map(token, np.frombuffer(x, dtype="<u4").tolist())) for x in ids]


def _by_batch(convert: Callable, path: str):
    @F.pandas_udf("binary")
    def convert_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            for i in range(0, len(rows), ROWS):
                yield pd.Series(convert(rows.iloc[i : i + ROWS].tolist(), path), dtype=object)

    return convert_all


def byte_token_ids(path: str):
    """A column function: text to ids, as binary of little-endian unsigned 32-bit integers."""
    return _by_batch(encode_texts, path)


def decoded_bytes(path: str):
    """A column function: ids as ``byte_token_ids`` gives them to the bytes of the text."""
    return _by_batch(decode_ids, path)


def round_trip(path: str):
    """A column function: text to its ``ids`` and the bytes that these are ``decoded`` to, by one worker."""

    @F.pandas_udf("ids binary, decoded binary")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for i in range(0, len(texts), ROWS):
                ids = encode_texts(texts.iloc[i : i + ROWS].tolist(), path)
                yield pd.DataFrame({"ids": ids, "decoded": decode_ids(ids, path)}, dtype=object)

    return there_and_back
