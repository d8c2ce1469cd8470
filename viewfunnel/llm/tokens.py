"""Exact token ids at the cost of a dictionary look-up per word.

The tokenizers meant here split a text at white space and between letters and
punctuation before they merge anything, so the ids of a text are those of its
words, one after another.  Words recur: each task encodes a word once and
looks it up afterwards.  Whatever is not a plain word between single spaces
goes through the tokenizer as it stands.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACE = re.compile(r"[^\S \n]")

# Words a task remembers: the recent ones and as many from before them.
REMEMBERED = 800_000
LONGEST = 40


def single_spaced(text: str) -> bool:
    """Whether single spaces and line ends are the only white space of a
    text and stand between other characters."""
    if text[0].isspace() or text[-1].isspace() or RARE_SPACE.search(text):
        return False
    return not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))


class TextEncoder:
    """Encodes whole texts as little-endian unsigned 32-bit ids.

    Special tokens' strings in a text are ordinary text.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # How the tokenizer spells a space and a Latin letter to its model.
        self.space = self.spelled(" a")[:-1]
        self.letters = {c: self.spelled(chr(c)) for c in range(65, 592) if chr(c).lower().isalpha()}
        self.recent: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def spelled(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def encode_plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode_part(self, part: str) -> bytes:
        """Ids of a part that begins and ends where the tokenizer splits."""
        ids = self.recent.get(part)
        if ids is not None:
            return ids
        ids = self.before.get(part)
        if ids is None:
            ids = self.split_part(part)
        if len(part) <= LONGEST:
            if len(self.recent) >= REMEMBERED:
                self.before, self.recent = self.recent, {}
            self.recent[part] = ids
        return ids

    def split_part(self, part: str) -> bytes:
        """Ids of a part not met before, by way of the words in it."""
        line, newline, rest = part.partition("\n")
        if newline and rest and line.strip() and not line[-1].isspace() and not rest[0].isspace():
            return self.encode_part(line) + self.encode_part("\n") + self.encode_part(rest)
        if len(part) > 2 and part[-1] in ".," and part[-2].lower().isalpha():
            return self.encode_part(part[:-1]) + self.encode_part(part[-1])
        word = part[1:]
        if part[0] == " " and word.isalpha() and max(word) < "\u0250" and "\u0130" not in word:
            ids = self.model.tokenize(self.space + word.translate(self.letters))
            return b"".join([i.id.to_bytes(4, "little") for i in ids])
        return self.encode_plain(part)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for an empty text or None."""
        if not text:
            return b""
        first, *rest = text.split(" ") if single_spaced(text) else SINGLE_SPACE.split(text)
        recent = self.recent
        out = [self.encode_plain(first)]
        for word in rest:
            part = " " + word
            ids = recent.get(part)
            if ids is None:
                ids = self.encode_part(part)
                recent = self.recent
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def shared_encoder(tokenizer: str) -> TextEncoder:
    """This process's encoder for a tokenizer, with the words it has met."""
    return TextEncoder(tokenizer)
