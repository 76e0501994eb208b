"""Token ids of whole texts, with one tokenizer call per distinct word.

A byte-level BPE tokenizer splits text before every run of white space that
follows other characters, so a text's ids are the ids of its white-space-led
words in a row. Words repeat far more often than texts do; each task keeps the
ids of the words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Unicode's White_Space characters, as the tokenizer's split pattern has them.
SPACES = "\t\n\v\f\r \x85\xa0  -     　"
PLAIN = re.compile(f"[^{SPACES}]+")
#: White space that may hold more than one cut, and with it the characters up to the next white space.
MAYBE_LONG = re.compile(r"\s\s(?:\s|\Z)")
LONG_SPACE = re.compile(f"([{SPACES}]{{3,}}[^{SPACES}]*|[{SPACES}]{{2,}}\\Z)")
WORD_STARTS = re.compile(f"(?<=[^{SPACES}])[{SPACES}]")
PIECE_CHARS = 1 << 19
GROUP_CHARS = 1 << 21
WORD_CHARS = 16
NO_IDS = np.empty(0, "<u4")
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
#: The tokenizer's split pattern always cuts between a Latin letter and a closing run of these.
MARKS = string.punctuation
LAST_LATIN = "\u024f"
#: The same cut as a search over whole texts, and a sign for what follows a word without a space.
CLOSED_WORD = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])([[:punct:]]+)([ \n]|$)"
AFTER = "\0"


def tokenizer_spec(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, to be sent to the tasks. The folder defaults to TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in slices of about ``size`` characters, each cut where a word starts."""
    at = 0
    while len(text) - at > size and (cut := WORD_STARTS.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def split_words(piece: str) -> list[str]:
    """The words of a text, or of a part of one that is cut where a word starts.

    Two white-space characters in a row are always cut apart when text follows them, so texts split at every
    space and line break. Longer runs aren't cut; each is one word with the characters behind it.
    """
    words: list[str] = []
    for i, part in enumerate(LONG_SPACE.split(piece) if MAYBE_LONG.search(piece) else [piece]):
        if i % 2:
            words.append(" " + part)
        elif part:
            found = part.replace("\n", " \n").split(" ")
            found[0] = " " + found[0]
            words += found
    return words


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering words used last.

    It holds about ``most_words`` words, and fewer if they are longer than ``WORD_CHARS`` on average. The ids are those
    of the library's plain call, which gives a special token's name inside a text that token's id.
    """

    def __init__(self, spec: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        known = json.loads(spec)
        if (known.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer must split text at byte level")
        vocabulary = known["model"]["vocab"]
        highest = max([*vocabulary.values(), *(token["id"] for token in known.get("added_tokens", []))])
        self.has_space = np.zeros(highest + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if token[0] == BYTE_SPACE]] = True
        self.tokenizer = Tokenizer.from_str(spec)
        # The same model for words of letters alone, which need no search for further cuts.
        self.letters = Tokenizer.from_str(spec)
        at_spaces = pre_tokenizers.Split(" ", "merged_with_next")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([at_spaces, as_bytes])
        self.special = {t["content"]: np.array([t["id"]], "<u4") for t in known.get("added_tokens", [])}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.most_words = most_words
        self.chars = 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers; none for null or empty text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Each text's ids, in order, found for about ``GROUP_CHARS`` characters at a time."""
        found: list[np.ndarray] = []
        group: list[str] = []
        last: list[bool] = []
        held = 0

        def encoded() -> Iterator[np.ndarray]:
            for ids, ends_text in zip(self._encode_pieces(group), last, strict=True):
                found.append(ids)
                if ends_text:
                    yield found[0] if len(found) == 1 else np.concatenate(found)
                    found.clear()
            group.clear()
            last.clear()

        for text in texts:
            for piece in self._cut(text or ""):
                if held > GROUP_CHARS:
                    yield from encoded()
                    held = 0
                group.append(piece)
                last.append(False)
                held += len(piece)
            last[-1] = True
        yield from encoded()

    def _cut(self, text: str) -> Iterator[str]:
        """A text's pieces; each name of a special token is one of its own."""
        if self.names is None or not self.names.search(text):
            yield from pieces(text)
            return
        for part in filter(None, self.names.split(text)):
            yield from [part] if part in self.special else pieces(part)

    def _encode_pieces(self, group: list[str]) -> list[np.ndarray]:
        """Look up each distinct word of the pieces once, then lay out the ids by array operations."""
        # Pieces without long white space split inside Arrow, where their words take no Python objects.
        long = [AFTER in piece or bool(MAYBE_LONG.search(piece)) for piece in group]
        found: list[np.ndarray] = [self.special.get(piece, NO_IDS) for piece in group]
        plain = [i for i, is_long in enumerate(long) if not is_long and group[i] not in self.special]
        if plain:
            texts = pa.array([group[i] for i in plain], pa.string())
            apart = pc.replace_substring_regex(texts, CLOSED_WORD, f"\\1 {AFTER}\\2\\3")
            split = pc.split_pattern(pc.replace_substring(apart, "\n", " \n"), " ")
            ends = split.offsets.to_numpy()
            coded = split.flatten().dictionary_encode()
            at = coded.indices.to_numpy().copy()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            distinct = [" " + w[1:] if w[:1] == AFTER else w for w in distinct]
            # A piece's first word has no space before it, which a space in its name tells.
            firsts: dict[str, int] = {}
            for place in ends[:-1].tolist():
                at[place] = firsts.setdefault(" " + distinct[at[place]], len(distinct) + len(firsts))
            for i, ids in zip(plain, self._lay_out([*distinct, *firsts], at, ends[1:-1]), strict=True):
                found[i] = ids
        for i in np.flatnonzero(long).tolist():
            coded = pa.array(split_words(group[i]), pa.string()).dictionary_encode()
            [found[i]] = self._lay_out(coded.dictionary.to_pylist(), coded.indices.to_numpy(), [])
        return found

    def _lay_out(self, distinct: list[str], at: np.ndarray, cuts: np.ndarray | list[int]) -> list[np.ndarray]:
        """The ids of the words ``distinct[i]`` for each ``i`` of ``at``, cut before the words ``cuts``."""
        new = [w for w in distinct if w not in self.known]
        if new:
            self.chars += sum(map(len, new))
            if 2 * max(len(self.known) + len(new), self.chars / WORD_CHARS) > self.most_words:
                self.older, self.known = self.known, {}
                self.chars, new = sum(map(len, distinct)), distinct
            self.known.update((w, self.older.pop(w)) for w in new if w in self.older)
            self._learn([w for w in new if w not in self.known])
        known = [self.known[w] for w in distinct]
        data = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        counts = sizes[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = data[np.repeat(starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(ids, ends[cuts])

    def _learn(self, words: list[str]) -> None:
        """Words that end in punctuation are put together from the word without it and the punctuation."""
        parts, needed = {}, {}
        for word in words:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalpha() and stem[-1] <= LAST_LATIN:
                marks = " " + word[len(stem) :]
                parts[word] = stem, marks
                needed[stem] = needed[marks] = None
            else:
                needed[word] = None
        self._encode_words([w for w in needed if w not in self.known])
        self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in parts.items())

    def _encode_words(self, words: list[str]) -> None:
        """Encode plain words in one text, since a call costs more than a word; others singly."""
        letters, spaced, lines, others = [], [], [], []
        for word in words:
            if word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN):
                letters.append(word)
            elif PLAIN.fullmatch(word):
                spaced.append(word)
            elif word[:1] in (" ", "\n") and PLAIN.fullmatch(word, 1) and len(self.newline) == 1:
                lines.append(word)
            else:
                others.append(word)
        self._encode_spaced(self.letters, letters)
        self._encode_spaced(self.tokenizer, spaced)
        self._encode_lines(lines)
        texts = [w if w[:1] == "\n" else w[1:] if w[:1] == " " else " " + w for w in others]
        for word, ids in zip(others, self._ids(self.tokenizer, texts), strict=True):
            self.known[word] = np.array(ids, "<u4").tobytes()

    def _encode_spaced(self, tokenizer: Tokenizer, words: list[str]) -> None:
        """Words led by a space, all in one text: each has one id that begins with a space."""
        if words:
            ids = np.array(self._ids(tokenizer, [" " + " ".join(words)])[0], "<u4")
            starts = (4 * np.flatnonzero(self.has_space[ids])).tolist()
            data = ids.tobytes()
            self.known.update(
                (word, data[a:b]) for word, a, b in zip(words, starts, [*starts[1:], len(data)], strict=True)
            )

    def _encode_lines(self, words: list[str]) -> None:
        """Words led by a line break or by nothing, each on a line: a line break before a word is an id."""
        if words:
            ids = np.array(self._ids(self.tokenizer, ["\n".join([w[1:] for w in words])])[0], "<u4")
            ends = np.append(np.flatnonzero(ids == self.newline[0]), len(ids))
            data, at, newline = ids.tobytes(), 0, np.array(self.newline, "<u4").tobytes()
            for word, end in zip(words, (4 * ends).tolist(), strict=True):
                self.known[word] = newline + data[at:end] if word[0] == "\n" else data[at:end]
                at = end + 4

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_encoders: dict[int, TextEncoder] = {}


def worker_encoder(spec: str) -> TextEncoder:
    """This worker process's encoder for ``spec``; tasks that follow each other share what it remembers."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]
