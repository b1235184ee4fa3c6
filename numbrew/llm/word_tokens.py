"""Token ids of whole texts from a lower-casing word tokenizer file.

A tokenizer file holds byte-level merges in which the last byte of a word
carries an end mark.  With a space in the mark's place, its vocabulary is one
of plain byte strings ranked by id, which ``tiktoken`` merges much faster than
the ``tokenizers`` library does.  Parts of Latin letters, where lower-casing and
word splitting take one small pattern, go this way; those with any other
character are encoded by the ``tokenizers`` library, and the ids are the same.

White space is a word boundary only, so a text's ids are those of its
space-separated parts in order.  Parts met lately are kept.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F

from numbrew.llm.recent import Recent

#: Latin parts: nothing in them is to be composed, and white space is plain.
_LATIN = re.compile(r"[\t\n\r\x20-\x7e¡-ſ]*")
_LETTER, _NUMBER = r"a-zªµºÀ-ÖØ-öø-ſ", r"0-9²³¹¼-¾"
#: What the tokenizer encodes separately, for lower-case Latin texts.
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
_END = "</w>"
#: Texts encoded at a time.
ROWS = 500


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are, and the others as U+0100 and on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Recent:
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model, bytes_ = json.load(file)["model"], _byte_of_character()
    ranks = {}
    for token, rank in model["vocab"].items():
        bare = token.removesuffix(_END)
        ranks[bytes(map(bytes_.__getitem__, bare)) + b" " * (bare != token)] = rank
    latin = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True  # their strings in a text are ordinary text

    def part_ids(part: str) -> bytes:
        if _LATIN.fullmatch(part):
            ids = latin.encode_ordinary(" ".join([*_WORDS.findall(part.lower()), ""]))
        else:
            ids = whole.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return Recent(part_ids)


def encode_parts(texts: list[str], path: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    ids = _encoder(path).__getitem__
    return [b"".join(map(ids, text.replace("\n", " ").split(" "))) for text in texts]


def word_token_ids(path: str):
    """A column function: text to ids, as binary of little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for i in range(0, len(texts), ROWS):
                yield pd.Series(encode_parts(texts.iloc[i : i + ROWS].tolist(), path), dtype=object)

    return encode
