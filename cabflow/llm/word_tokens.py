"""Token ids of whole texts through a tokenizer file, with a memory of words already seen.

The tokenizers this works for never join characters across a space, so a text's ids are the ids
of its space-separated parts in order. Natural text repeats most of its words; remembering their
ids costs a dictionary look-up instead of a run of merges.
"""

from __future__ import annotations

import os
from string import punctuation
from struct import pack

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words in each of two generations remembered per Python worker, about 200 MB in all. When the
#: newer one is full it becomes the older one, so words in use stay known.
REMEMBERED_WORDS = 400_000
#: Longer parts (encoded data, run-on text) are not worth remembering.
LONGEST_REMEMBERED = 40

_encoders: dict[str, WordEncoder] = {}


def _lower(text: str) -> str:
    """Lower case where that can't change how a lower-casing tokenizer reads the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class WordEncoder(dict):
    """Maps a space-free part of a text to its ids as little-endian unsigned 32-bit integers.

    Made for tokenizers that lower their input and split words from punctuation. The names of
    special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            word = part.rstrip(punctuation)
            if word != part and word[-1:].lower()[-1:].isalpha():
                ids = self[word] + self[part[len(word) :]]
            else:
                found = self._encode(part)
                ids = pack(f"<{len(found)}I", *found)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def _encode(self, part: str) -> list[int]:
        if part.isalpha() and part.islower() and max(part) < "\u0100":
            # The normalizer and the splitter leave such a word as it is.
            word = part if part.isascii() else self.as_bytes(part)[0][0]
            return [token.id for token in self.merges.tokenize(word)]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` (none for a null text) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _lower(text).replace("\n", " ").split(" ")))


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file ``path``, which every worker can read."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
