"""Token ids of whole texts, word by word, with the ``tokenizers`` library.

For tokenizers that drop white space a text's ids are its words' ids in a row,
so each distinct word is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from struct import pack

import regex
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"

# Words remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000

# Letters for which Python's and the library's lower-casing agree in any context.
LAST_LATIN = "\u024f"
_LATIN = regex.compile(f"[\x21-{LAST_LATIN}]+")


def tokenizer_file(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes a printable byte as itself, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of each word (UTF-8, without ASCII white space) as little-endian uint32 bytes.

    Latin words are split by the tokenizer file's own pattern and each distinct
    piece goes to the library's BPE model; any other word, and one that holds a
    special token's string, goes through the library's whole encoding.  A comma
    or full stop after a letter is always a piece of its own.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if word[-1:] in (b",", b".") and lowered[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif lowered.isalpha() and max(text) <= LAST_LATIN:
            ids = self.piece(lowered)
        elif _LATIN.fullmatch(text) and not any(s in text for s in self.specials):
            plain = text if text.isascii() else unicodedata.normalize("NFC", text)
            ids = b"".join(self.piece(p) for p in self.split(plain.lower()))
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece
            if not piece.isascii():
                letters = piece.encode().decode("latin-1").translate(self.letters)
            found = [t.id for t in self.tokenizer.model.tokenize(letters)]
            ids = self.pieces[piece] = pack(f"<{len(found)}I", *found)
        return ids

    def text_bytes(self, text: str | None) -> bytes:
        """Ids of a whole text as bytes; a null text has none."""
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One encoder per Python worker and tokenizer file."""
    return WordIds(path)
