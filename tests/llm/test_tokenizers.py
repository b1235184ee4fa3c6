"""Both encoders against the libraries that define their vocabularies."""

import os
import random
import struct

import tiktoken
from tokenizers import Tokenizer

from numbrew.llm import byte_tokens, word_tokens

FOLDER = os.environ["TOKENIZER_DIR"]

#: Letters of several scripts, marks, white space and word endings, mixed at random for the test.
PIECES = [*"abcdefghinorstABCSİŸſßéüªº²½×÷ʒΣσ漢字😀́ \u0085  \t\r\n\f  0123456789.,-_=#'", "'s", "'LL", "n't", "<|endoftext|>", " the", "ing "]


def mixed_texts() -> list[str]:
    rng = random.Random(5)
    short = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(5000)]
    return ["", " ", *short, *(x * n for x in ("a", "=-", " ", "é") for n in (1, 127, 128, 129, 1000))]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_word_ids_are_those_of_the_library():
    path, texts = os.path.join(FOLDER, "word_bpe_49k.json"), mixed_texts()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    expected = [packed(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    assert word_tokens.encode_parts(texts, path) == expected


def test_byte_ids_are_those_of_the_library_and_decode_to_the_text():
    path, texts = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), mixed_texts()
    with open(path, "rb") as file:
        ranks = byte_tokens.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = byte_tokens.encode_texts(texts, path)
    assert ids == [packed(library.encode_ordinary(text)) for text in texts]
    assert byte_tokens.decode_ids(ids, path) == [text.encode() for text in texts]


def test_one_word_of_a_million_letters_is_encoded():
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    text = "ab" * 500_000
    assert byte_tokens.decode_ids(byte_tokens.encode_texts([text], path), path) == [text.encode()]
