"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# White space that is neither the start nor the end of a run of blanks: only
# there can a split before a blank change the tokens.
_INNER_BLANK = re.compile(r"\s \s")
_CACHED_WORDS = 1_000_000
_encoders: dict[int, "WordEncoder"] = {}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text, sent to every executor (a vocabulary has a fixed size)."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges across a blank that follows a character
    and precedes another, so the ids of a text are those of its words, each
    with its leading blank.  The words' ids are kept in a bounded table.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # A text that holds one of these is cut there first, so it is encoded whole.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add ``words``, which followed a blank, to the known ones.

        The signs at the end of a word are tokens of their own, so a word is
        looked up without them first.
        """
        cut = {}
        for word in words:
            end = len(word)
            while end and not word[end - 1].isalnum():
                end -= 1
            cut[word] = (" " + word[:end], word[end:]) if end else (" " + word, "")
        parts = list({part for pair in cut.values() for part in pair if part not in self.parts})
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.parts[part] = array("I", found.ids).tobytes()
        for word, (start, end) in cut.items():
            self.known[word] = self.parts[start] + self.parts[end]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if _INNER_BLANK.search(text) or any(name in text for name in self.added):
            return self._plain(text)
        first, *words = text.split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > _CACHED_WORDS:
                self.known.clear()
                self.parts.clear()
                new = set(words)
            self._learn(new)
        return self._plain(first) + b"".join(map(self.known.__getitem__, words))


def encoder(shared: Broadcast) -> WordEncoder:
    """This Python worker's encoder; later tasks find its words already known."""
    key = hash(shared.value)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]
