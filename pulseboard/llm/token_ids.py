"""Token ids of whole texts, one vocabulary lookup per distinct word.

The vocabulary splits at white space before anything else, so a text's ids are
its words' ids in a row. Each worker keeps the ids of words it has met, packed
as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct

from tokenizers import Tokenizer

def _byte_letters() -> list[str]:
    """The printable stand-in that byte-level vocabularies use for each byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _latin(word: str) -> bool:
    """Letters whose lower case and composed form do not depend on their neighbours."""
    if word.isascii():
        return True
    try:
        word.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class PackedIds(dict):
    """word -> packed ids for a lower-casing byte-level BPE tokenizer file.

    Remembers up to ``most_words`` words (some 250 bytes each); the rest are
    looked up each time.
    """

    def __init__(self, path: str, most_words: int = 250_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        byte = _byte_letters()
        self.letters = {c: "".join(byte[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}
        self.most_words = most_words

    def __missing__(self, word: str) -> bytes:
        end = word[-1] if word[-1] in ".," else ""
        stem = word[:-1] if end else word
        if stem.isalpha() and _latin(stem):
            letters = stem.lower().translate(self.letters)
            ids = b"".join([self.packed[t.id] for t in self.tokenize(letters)])
            if end:
                ids += self[end]
        else:
            ids = self._whole(word)
        if len(self) < self.most_words and len(word) < 100:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def of(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        # str.split() also splits at these; the vocabulary does not.
        if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))
