"""Token ids of whole texts by a word-level BPE, with the ids of words seen before kept.

The vocabulary file's tokenizer splits at white space and lets no token span
two words, so a text's ids are those of its words in a row.  Natural text
repeats most words, so each Python worker keeps their ids.
"""

from __future__ import annotations

import functools
import os
import re
from struct import pack

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinora.llm.rows import LOWER_CASE

WORD_VOCABULARY = "word_bpe_49k.json"
#: Entries a Python worker keeps, about 100 MB.
CACHED_WORDS = 400_000

_LETTERS = re.compile(rb"[a-z]+\Z")
_ACCENTED = re.compile(r"[a-zÀ-ÖØ-öø-ÿ]+\Z")
_THEN_MARKS = re.compile(rb"(.*(?:[a-z0-9]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)\Z", re.DOTALL)


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokens(dict):
    """The ids of each word, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if _LETTERS.match(word):
            ids = [token.id for token in self.model.tokenize(word.decode())]
        elif split := _THEN_MARKS.match(word):
            # Marks after a letter or digit, if no apostrophe is among them, are always split from it.
            return self._keep(word, self[split[1]] + self[split[2]])
        elif _ACCENTED.match(text := word.decode(errors="replace")):
            # One word for the model as well, which reads each byte as a letter of its own.
            ids = [token.id for token in self.model.tokenize(self.byte_level.pre_tokenize_str(text.lower())[0][0])]
        else:
            return self._keep(word, self._plainly(text))
        return self._keep(word, pack(f"<{len(ids)}I", *ids))

    def _plainly(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if any(token in text for token in self.special):
            # These may join words, and have ids of their own.  In other capitals they are plain text.
            self.tokenizer.encode_special_tokens = False
            try:
                return self._plainly(text.decode(errors="replace"))
            finally:
                self.tokenizer.encode_special_tokens = True
        return b"".join(map(self.__getitem__, text.translate(LOWER_CASE).split()))


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a vocabulary file, loaded once in each Python worker."""
    return WordTokens(path)
