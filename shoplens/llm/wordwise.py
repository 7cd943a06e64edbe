"""Whole-text tokenisation through a memo of words.

Both byte-level and word-level BPE split a text where white space follows
something else before they merge anything, so a text's ids are its words'
ids, joined. A corpus repeats its words; each task therefore encodes a word
once and looks it up afterwards, which gives the library's exact ids at a
fraction of the work. Each word carries the white space before it. They also
split between a letter and a full stop or comma, so a word that ends a clause
is made up of the plain word's value and the mark's.

Ids are looked up for many texts at once: each of their distinct words once,
in Arrow arrays, without a Python object per word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What tokenizers' patterns take as white space (Unicode White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
BLOCK_CHARS = 1 << 20
#: Words are kept up to this many characters in total (for counts about 120 MB of memory, and as much set aside).
MEMO_CHARS = 5_000_000
#: Texts of about this many bytes are looked up together.
GROUP_BYTES = 4 << 20
#: Words sent to the library as one text.
LEARN_WORDS = 4096
#: Stands between words while texts are cut.
SEAM = "\0"
#: Letters and digits that no Unicode version changes.
PLAIN = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a very long text where a word begins, so that few of its words are in memory at once."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def ends_clause(word: str) -> bool:
    """Whether a word is a letter with one full stop or comma after it. Only scripts whose letters no Unicode version changes."""
    return word[-1] in ".," and word[-2:-1].isalpha() and word[-2] < "\u0500"


class WordMemo(dict):
    """Word -> value; ``learn`` gives the values of words not seen yet.

    Values can be added: a text's value is the sum of its words'.

    When it is full (``most_chars``), its words are set aside and come back as
    they are met again, so that words in use stay and the many seen once go.
    """

    def __init__(self, learn: Callable[[list[str]], list]):
        super().__init__()
        self.learn = learn
        self.most_chars = MEMO_CHARS
        self.marks = dict(zip(".,", learn([".", ","])))
        self.chars = 0
        self.aside: dict = {}

    def of(self, text: str) -> Iterator[list]:
        """The values of the text's words, one list per block of a very long text."""
        for block in blocks(text):
            words = WORD.findall(block)
            values = list(map(self.get, words))
            gaps = [i for i, value in enumerate(values) if value is None]
            if gaps:
                self._meet({words[i] for i in gaps})
                for i in gaps:
                    values[i] = self[words[i]]
            yield values

    def _meet(self, unseen: set[str]) -> None:
        if self.chars > self.most_chars:
            # Words that the caller still looks up are among the unseen ones, so all others may go.
            self.aside = dict(self)
            self.clear()
            self.chars = 0
        ending = set(filter(ends_clause, unseen))
        plain = {word for word in (unseen - ending).union(word[:-1] for word in ending) if word not in self}
        self.chars += sum(map(len, ending)) + sum(map(len, plain))
        new = []
        for word in plain:
            if word in self.aside:
                self[word] = self.aside[word]
            else:
                new.append(word)
        self.update(zip(new, self.learn(new)))
        for word in ending:
            self[word] = self[word[:-1]] + self.marks[word[-1]]


class KnownIds:
    """Words and their ids, each word's as little-endian unsigned 32-bit integers in one binary value."""

    def __init__(self, words: pa.Array | None = None, ids: pa.Array | None = None):
        self.words = pa.array([], pa.string()) if words is None else words
        self.ids = pa.array([], pa.binary()) if ids is None else ids

    def __iter__(self) -> Iterator[str]:
        return iter(self.words.to_pylist())


class IdMemo(KnownIds):
    """The ids of words met so far, from which ``of`` puts together those of texts.

    Words not met yet go to the library many at a time, as one text: it spends more on a text than on a word.
    When the memo is full (``most_chars``), its words are set aside and come back as they are met again.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.aside = KnownIds()
        self.tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())
        self.most_chars = MEMO_CHARS
        special = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
        marks = "".join("\\" + mark for mark in punctuation if mark not in special)
        self.end_marks = f"([{PLAIN}])([{marks}]+)({SEAM}|$)"

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """All ids of each text, in order; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # The words of a group, all different at worst, fit into the memo.
        most = min(GROUP_BYTES, self.most_chars)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype="int64")
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = int(np.searchsorted(sizes, before + most, "right"))
            if stop > start:
                yield from self._of_group(texts.slice(start, stop - start))
            else:
                stop = start + 1
                yield b"".join(chain.from_iterable(self._of_group(pa.array([x])) for x in blocks(texts[start].as_py())))
            start = stop

    def _of_group(self, texts: pa.Array) -> Iterator[bytes]:
        cut = pc.replace_substring_regex(texts, f"[{SPACE}]+", f"{SEAM}\\0")
        cut = pc.split_pattern(pc.replace_substring_regex(cut, self.end_marks, f"\\1{SEAM}\\2\\3"), SEAM)
        found = cut.flatten().dictionary_encode()
        ids = self._look_up(found.dictionary).take(found.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, "int32")[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        data = memoryview(data) if data else b""
        # A text that holds the seam itself can't be cut this way.
        whole = set(np.flatnonzero(pc.match_substring(texts, SEAM).to_numpy(zero_copy_only=False)).tolist())
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            yield self._each([texts[i].as_py()])[0].as_py() if i in whole else bytes(data[start:end])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        places = pc.index_in(words, value_set=self.words)
        if places.null_count:
            unseen = words.filter(places.is_null())
            if chars_in(self.words) + chars_in(unseen) > self.most_chars:
                self.aside = KnownIds(self.words, self.ids)
                self.words, self.ids = self.words[:0], self.ids[:0]
                unseen = words
            self._meet(unseen)
            places = pc.index_in(words, value_set=self.words)
        return self.ids.take(places)

    def _meet(self, unseen: pa.Array) -> None:
        places = pc.index_in(unseen, value_set=self.aside.words)
        new = unseen.filter(places.is_null())
        # Words that begin with white space and end without can stand side by side in one text.
        inner = pc.match_substring_regex(new, f"(?s)^[{SPACE}].*[^{SPACE}]$")
        joint, other = new.filter(inner), new.filter(pc.invert(inner))
        parts = [joint.slice(at, LEARN_WORDS) for at in range(0, len(joint), LEARN_WORDS)]
        places = places.drop_null()
        self.words = pa.concat_arrays([self.words, self.aside.words.take(places), joint, other])
        self.ids = pa.concat_arrays([self.ids, self.aside.ids.take(places), *map(self._together, parts), self._each(other.to_pylist())])

    def _together(self, words: pa.Array) -> pa.Array:
        """Ids of words that the library encodes as one text; the places of the tokens tell whose they are."""
        found = self.tokenizer.encode("".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False)
        starts = np.fromiter(chain.from_iterable(found.offsets), "int64")[::2]
        ends = np.searchsorted(starts, np.cumsum(pc.utf8_length(words).to_numpy()))
        return binary_values(found.ids, ends)

    def _each(self, words: list[str]) -> pa.Array:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return binary_values(list(chain.from_iterable(found)), np.cumsum(list(map(len, found)), dtype="int64"))


def chars_in(words: pa.Array) -> int:
    return pc.sum(pc.utf8_length(words), min_count=0).as_py()


def binary_values(ids: list[int], ends: np.ndarray) -> pa.Array:
    """Ids cut at ``ends``, as an array of binary values."""
    places = np.concatenate([[0], 4 * ends]).astype("int32")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(places), pa.py_buffer(np.array(ids, "<u4"))])


def id_memo(tokenizer_file: str, most_chars: int = MEMO_CHARS) -> IdMemo:
    """A memo of ids, which a Python worker keeps from task to task; each task sets its limit."""
    memo = _id_memo(tokenizer_file)
    memo.most_chars = most_chars
    return memo


@cache
def _id_memo(tokenizer_file: str) -> IdMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return IdMemo(Tokenizer.from_file(tokenizer_file))


def ids_of(memo: IdMemo, text: str | None) -> bytes:
    """All ids of one text, four bytes each."""
    return next(memo.of(pa.array([text], pa.string())))
