"""Token ids of whole texts, with a cache of the ids of every word seen."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words held in a task's cache (about 200 bytes each) before it starts anew.
CACHED_WORDS = 750_000


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's file, read here, to all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordIds(dict):
    """The ids (little-endian 32-bit, as bytes) of words as they are looked up.

    For tokenizers that drop white space and never join text across it, so
    that a text's ids are those of its words in turn.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[-2:-1].isalpha():
            # A mark after a letter is a token of its own.
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = b"".join(x.to_bytes(4, "little") for x in found)
        self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        raw = (text or "").encode()
        # The tokenizer lower-cases anyway, except in names of special tokens.
        words: Iterable[bytes] = (raw if b"<|" in raw else raw.lower()).split()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))


_CACHES: dict[int, WordIds] = {}


def word_ids(vocabulary: str) -> WordIds:
    """This process's cache for a tokenizer file's content."""
    key = hash(vocabulary)
    if key not in _CACHES:
        _CACHES[key] = WordIds(vocabulary)
    return _CACHES[key]
