"""Token ids of whole texts, with a cache of words.

A tokenizers file is applied word by word: a single space between two words
always separates tokens, so the ids of a text are those of its words in order.
Frequent words are looked up instead of encoded again. A new word of plain Latin
letters goes straight to the tokenizer's model, which takes a third of the time.
For many texts at once, a compact table keeps the ids of more words than the cache.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from types import ModuleType
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words of one generation, about 180 bytes each; a cache holds two. Words at the start of a line are fewer.
CACHED_WORDS = 400_000
CACHED_STARTS = 50_000
# Words that stay between tasks.
KEPT_WORDS = 150_000
# Bytes of the table of words that serves many texts at once, about 40 for each word.
TABLE_BYTES = 64 << 20
# Memory of the texts encoded together. Arrow hashes the whole table for each group, which smaller ones are not worth.
GROUP_BYTES = 32 << 20
LEAST_GROUP_BYTES = 8 << 20
# Stands for a word whose text has to be encoded in one piece; no tokenizer has this id.
_WHOLE_TEXT = np.uint32(0xFFFFFFFF)
# Letters that every step of a tokenizer changes one by one. The next one, a capital I with a dot, becomes two characters.
LETTERS = [chr(c) for c in range(0x130) if chr(c).isalpha()]
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Unsplittable(Exception):
    """White space next to a space: such a text has to be encoded in one piece."""


class _Words(dict):
    """Ids of words as bytes of unsigned 32-bit integers; a missing word is encoded and kept.

    A full cache becomes the older generation. Words met again move back, the
    others are forgotten when the next generation is full.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], bytes], before: str, heads: _Words | None = None):
        super().__init__()
        self.most = CACHED_WORDS if heads is not None else CACHED_STARTS
        self.encode, self.before, self.heads = encode, before, heads if heads is not None else self
        self.line_end = encode("\n")
        self.older: dict[str, bytes] = {}
        self.model, self.letters, self.lead = tokenizer.model, {}, ""
        prepared = lambda text: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text))
        if tokenizer.pre_tokenizer:
            self.letters = {ord(c): prepared(c) for c in LETTERS}
            self.lead = prepared(before + "a").removesuffix(self.letters[ord("a")])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.letters and word.isalpha() and max(word) <= LETTERS[-1]:
                ids = array("I", [t.id for t in self.model.tokenize(self.lead + word.translate(self.letters))]).tobytes()
            elif not word or word[0].isspace() or word[-1].isspace():
                raise _Unsplittable
            elif "\n" in word:  # two words around a line end are rarely met again as a pair
                return self._lines(word)
            else:
                ids = self._parts(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _lines(self, word: str) -> bytes:
        lines = word.split("\n")
        if all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
            return self[lines[0]] + b"".join(self.line_end + self.heads[line] for line in lines[1:])
        return self.encode(self.before + word)

    def _parts(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if core and core != word and core[-1].isalnum() and core[-1] != "\u0130":
            return self[core] + self.heads[word[len(core):]]
        return self.encode(self.before + word)


def _ids_or_mark(words: _Words, word: str) -> bytes:
    try:
        return words[word]
    except _Unsplittable:
        return _WHOLE_TEXT.tobytes()


class _WordTable:
    """Ids of words in Arrow and NumPy columns, a quarter of the size of a dictionary and quick to search for many words."""

    def __init__(self, words: _Words):
        self.encoded = words
        self.clear()

    def clear(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def rows(self, words: pa.Array) -> np.ndarray:
        """The row of each of these distinct words; missing ones are encoded and added."""
        found = pc.index_in(words, value_set=self.words)
        new, rows = words.filter(found.is_null()), found.fill_null(-1).to_numpy().astype(np.int64)
        rows[rows < 0] = len(self.words) + np.arange(len(new))
        ids = [_ids_or_mark(self.encoded, word) for word in new.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return rows

    def joined(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words in these rows, one after the other."""
        starts = self.ends[rows]
        sizes = self.ends[rows + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]

    def trim(self) -> None:
        """Start anew when the table has grown too large."""
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > TABLE_BYTES:
            self.clear()


class TextEncoder:
    """Encode texts with a tokenizers file, given as its JSON text. Special tokens in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.heads = _Words(self.tokenizer, self.whole, "")
        self.words = _Words(self.tokenizer, self.whole, " ", self.heads)
        self.table = _WordTable(self.words)

    def forget(self) -> None:
        """Free most cached words and Arrow's unused memory: an idle worker keeps both, while other stages need them.

        The words met first stay, since most frequent words are among them.
        """
        for words in (self.heads, self.words):
            first = list(islice(words.items(), KEPT_WORDS))
            words.clear()
            words.older = {}
            words.update(first)
        pa.default_memory_pool().release_unused()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's order; null is an empty text."""
        if not text:
            return b""
        words = text.split(" ")
        try:
            return self.heads[words[0]] + b"".join(map(self.words.__getitem__, words[1:]))
        except _Unsplittable:
            return self.whole(text)

    def all_ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """What :meth:`ids` gives for each text. Groups of texts are encoded together, each distinct word once."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += sys.getsizeof(text)
            if size >= GROUP_BYTES:
                yield from self._group_ids(group)
                group, size = [], 0
        yield from self._group_ids(group) if size >= LEAST_GROUP_BYTES else map(self.ids, group)

    def _group_ids(self, texts: list[str | None]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()).fill_null(""), " ")
        words = split.flatten().dictionary_encode()
        rows, places, ends = self.table.rows(words.dictionary), words.indices.to_numpy(), split.offsets.to_numpy()
        for text, start, end in zip(texts, ends[:-1], ends[1:]):
            text = text or ""
            first, others = _ids_or_mark(self.heads, text.partition(" ")[0]), self.table.joined(rows[places[start + 1:end]])
            split_well = first != _WHOLE_TEXT.tobytes() and _WHOLE_TEXT not in others
            yield first + others.tobytes() if split_well else self.whole(text)
        self.table.trim()


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder, kept between the tasks that a worker runs."""
    kept = sys.modules.setdefault("_text_encoders", ModuleType("_text_encoders"))
    key = f"encoder_{hash(tokenizer_json)}"
    if not hasattr(kept, key):
        setattr(kept, key, TextEncoder(tokenizer_json))
    return getattr(kept, key)


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizers file that the caller's machine can read."""
    with open(path, encoding="utf-8") as f:
        return f.read()
