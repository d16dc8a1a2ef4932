"""Token ids of whole texts, with each distinct word run through the tokenizer once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, repeat
from operator import is_
from string import punctuation

import numpy as np

#: Characters of text taken at a time, and characters of distinct words remembered per process.
TEXT_CHARS = 1 << 20
WORD_CHARS = 1 << 23
#: New words that go through the tokenizer in one string.
WORDS_TOGETHER = 512
#: A single line break between other characters; the piece behind it keeps it.
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")


class TextEncoder:
    """Encodes texts exactly as the tokenizer file does, as little-endian unsigned 32-bit ids.

    The tokenizers at hand never join characters across a single space or line
    break that has other characters on both sides, nor letters and the marks
    behind them, so a text is cut there and each piece's ids are remembered.  A
    text with white space beside a space is encoded whole.

    A special token's name in a text becomes that token, as the tokenizer's own
    call does.  With ``names_are_text`` it is ordinary text instead, which is
    safer if the texts' authors are unknown.
    """

    def __init__(self, path: str, names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_are_text
        self.names = [] if names_are_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words in one string are told apart by the tokens that open a word with its space or, in some vocabularies, close it.
        tokens = self.tokenizer.get_vocab()
        self.closing = any(t.endswith("</w>") for t in tokens)
        self.edges = np.zeros(max(tokens.values()) + 1, bool)
        self.edges[[i for t, i in tokens.items() if (t.endswith("</w>") if self.closing else t.startswith("Ġ"))]] = True
        self.known: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {}
        self.room = WORD_CHARS

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, dtype="<u4").tobytes()

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word of letters behind a space."""
        for first in range(0, len(words), WORDS_TOGETHER):
            some = words[first:first + WORDS_TOGETHER]
            data = next(self._ids([" " + " ".join(some)]))
            edges = 4 * np.flatnonzero(self.edges[np.frombuffer(data, "<u4")])
            if len(edges) != len(some):
                yield from self._ids([" " + w for w in some])
                continue
            cuts = [0, *(edges + 4).tolist()] if self.closing else [*edges.tolist(), len(data)]
            yield from map(data.__getitem__, map(slice, cuts, cuts[1:]))

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words; those of letters and marks behind them are put together from both."""
        plain, marked, other = set(), [], []
        for word in words:
            self.room -= len(word)
            letters = word.rstrip(punctuation)
            if letters.isalpha():
                if letters not in self.known:
                    plain.add(letters)
                if len(letters) < len(word):
                    marked.append((word, letters, word[len(letters):]))
            elif not word or word[-1].isspace() or word[0].isspace() and word[0] != "\n":
                self.known[word] = None
            else:
                other.append(word)
        new = sorted(plain)  # alike words in a row are encoded faster
        self.known.update(zip(new, self._word_ids(new)))
        marks = list({mark for _, _, mark in marked} - self.marks.keys())
        self.marks.update(zip(marks, self._ids(marks)))
        for word, letters, mark in marked:
            self.known[word] = self.known[letters] + self.marks[mark]
        self.known.update(zip(other, self._ids([w if w[0] == "\n" else " " + w for w in other])))

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        cut = [[text] if " \n" in text else LINE_BREAK.sub(" \n", text).split(" ") for text in texts]
        heads = [words.pop(0) for words in cut]
        words = list(chain.from_iterable(cut))
        found = list(map(self.known.get, words))
        new = list(map(is_, found, repeat(None)))
        if self.room < 0:  # words in use stay
            self.known = {w: ids for w, ids in zip(words, found) if ids}
            self.marks = {}
            self.room = WORD_CHARS - sum(map(len, self.known))
        self._learn(set(compress(words, new)))
        for at in compress(range(len(words)), new):
            found[at] = self.known[words[at]]
        end = 0
        for text, head, first, words in zip(texts, heads, self._ids(heads), cut):
            start, end = end, end + len(words)
            if words and head[-1:].isspace() or any(name in text for name in self.names):
                yield next(self._ids([text]))
                continue
            try:
                yield first + b"".join(found[start:end])
            except TypeError:  # a word without ids of its own
                yield next(self._ids([text]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= TEXT_CHARS:
                yield from self._encode_some(some)
                some, size = [], 0
        if some:
            yield from self._encode_some(some)


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder per process, so that the tasks a worker runs share the words already known."""
    return TextEncoder(path)
