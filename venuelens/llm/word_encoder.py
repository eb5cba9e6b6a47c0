"""Token ids of whole texts with a tokenizers model, encoding each distinct word only once."""

from __future__ import annotations

import functools
import re
from array import array

from tokenizers import Tokenizer

#: Characters that libraries differ on whether they are white space.
UNSURE_SPACE = "\x1c\x1d\x1e\x1f"
OTHER_SPACE = "\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
RUNS_OF_SPACE = ("  ", " \n", "\n ", "\n\n")
#: A word after a single space or line break, or else anything with all the white space before it.
WORDS_AND_SPACE = re.compile(r" (\S+)|(\n\S+)|(\s*\S+|\s+)")
#: Latin letters and then ASCII punctuation, without apostrophes: tokenizers cut between the two.
#: The letter İ becomes two characters in lower case, so it is left out.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words whose ids each worker keeps: at most twice as many.
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(byte_characters()))


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer that splits them as GPT-2 does.

    Such a tokenizer gives a text the ids of its words one after the other, each
    taken with the white space before it. Words recur, so the ids of those after a
    single space or line break are kept here; a text costs one lookup per word.
    When there are too many, they move to ``older``, from where those in use come
    back. The results equal ``tokenizer.encode``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, {}
        self.line_break = self.whole("\n")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(map(text.__contains__, UNSURE_SPACE)):
            return self.whole(text)
        if any(map(text.__contains__, RUNS_OF_SPACE)) or any(map(text.__contains__, OTHER_SPACE)):
            found = WORDS_AND_SPACE.findall(text)
            return b"".join([self[a or b] if a or b else self.whole(c) for a, b, c in found])
        first, *words = text.replace("\n", " \n").split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))

    def whole(self, text: str) -> bytes:
        """What the tokenizer itself gives."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.word(word)
            if len(word) > CACHED_LENGTH:
                return ids
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def word(self, word: str) -> bytes:
        """The ids of a word that starts with a line break or else follows a space."""
        after_break = word.startswith("\n")
        plain = PLAIN_WORD.fullmatch(word[1:] if after_break else " " + word)
        if plain is None:
            return self.whole(word if after_break else " " + word)
        return (self.line_break if after_break else b"") + self.part(plain[1]) + self.part(plain[2])

    def part(self, part: str) -> bytes:
        """The ids of what the tokenizer never splits before merging."""
        if not part:
            return b""
        if part.isascii():
            part = part.replace(" ", BYTE_CHARACTERS[32])
        else:
            part = part.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()


class LowerCaseEncoder(WordEncoder):
    """Encodes with a BPE tokenizer that lower-cases texts, drops white space and marks the ends of words."""

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(map(text.__contains__, UNSURE_SPACE)):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        return self.whole(word) if plain is None else self.part(plain[1].lower()) + self.part(plain[2])


@functools.lru_cache(maxsize=2)
def encoder_from_file(path: str, lower_case: bool = False) -> WordEncoder:
    """The encoder of a tokenizers JSON file, loaded once in each Python worker."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return (LowerCaseEncoder if lower_case else WordEncoder)(tokenizer)
