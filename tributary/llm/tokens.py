"""Token ids of texts from a tokenizer that drops white space and marks word ends.

Such a tokenizer never merges across white space, so the ids of a text are the
ids of its words one after another. Nor does it merge letters or digits with the
marks after them. Most words repeat, so Arrow finds the distinct ones of some texts,
and each task keeps the ids of words and marks it has seen and asks the tokenizer
only for new ones.
"""

from __future__ import annotations

import os
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tributary.llm.columns import text_slices

# Words whose ids a task keeps; about 100 MB.
CACHED_WORDS = 500_000
# Bytes of text to encode at once: the more, the more words they share.
ENCODED_BYTES = 1 << 22

# Letters below this code point have no marks that combine and one lower-case form.
_PLAIN = 0x250
# Below this one, Python and the tokenizer agree on what letters and digits are.
_AGREED = "\u0530"
# Marks that form one piece when they stand together; an apostrophe may begin a suffix.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _lower(text: bytes) -> bytes:
    """``text`` with A-Z in lower case, but as it is where combining marks (U+0300 to
    U+036F) might join a small letter and not its capital."""
    return text if b"\xcc" in text or b"\xcd" in text else text.lower()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _joined(ids: np.ndarray, begin: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries ``at`` one after another, and the end of each after a 0."""
    begin, size = begin[at], size[at]
    ends = np.concatenate([[0], np.cumsum(size)])
    return ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)], ends


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file; strings of special tokens are ordinary text."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        # A task has one core; the library's own threads would only wait for work on it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # Which ids end a word.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # The model sees each byte of a word as one printable character.
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {b: shown.pre_tokenize_str(chr(c))[0][0][i] for c in range(0x61, _PLAIN)
                        for i, b in enumerate(chr(c).encode())}
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        # Ids of all known words, and where each word's begin and how many they are.
        self.ids, self.begin, self.size = np.zeros(0, self.dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Whether marks after the word are a piece of their own.
        self.closed = np.zeros(0, bool)
        self._number([b""])

    def _letters(self, word: bytes) -> bytes | None:
        """How the model sees a word of plain letters; nothing for any other word."""
        if word.isalpha():  # A-Z and a-z only
            return word.lower()
        if word.isascii():
            return None
        text = word.decode()
        lower = text.lower()
        if text.isalpha() and lower.isalpha() and max(text) < chr(_PLAIN):
            return lower.encode().decode("latin-1").translate(self.letters).encode()
        return None

    def _learn(self, words: list[bytes]) -> None:
        # A run of plain letters is one piece for the model and skips the costly
        # normalisation; a thousand of them go in one call.
        shown = [self._letters(word) for word in words]
        closed = np.array([run is not None for run in shown])
        order = np.argsort(~closed, kind="stable")
        runs = [run for run in shown if run is not None]
        others = [words[i].decode() for i in order[len(runs):].tolist()]
        ids, sizes = [self.ids], []
        for at in range(0, len(runs), 1000):
            some = b" ".join(runs[at:at + 1000]).decode()
            ids.append(np.array(self.plain.encode_batch_fast([some], add_special_tokens=False)[0].ids, self.dtype))
            sizes.append(np.diff(np.flatnonzero(self.last[ids[-1]]), prepend=-1))
        for encoded in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            ids.append(np.array(encoded.ids, self.dtype))
            sizes.append([len(encoded.ids)])
        begin, size = np.zeros((2, len(words)), np.int64)
        size[order] = np.concatenate(sizes)
        begin[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        closed[order[len(runs):]] = [not word or word[-1] < _AGREED and word[-1].lower()[-1].isalnum() for word in others]
        self.ids, self.begin, self.size, self.closed = map(np.concatenate, (
            ids, [self.begin, begin], [self.size, size], [self.closed, closed]))

    def _number(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; new ones are learnt."""
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        return found

    def _parts(self, words: pa.StringArray) -> np.ndarray:
        """Two numbers for each word, whose ids together are the word's: mostly itself and the marks after it."""
        bare = pc.ascii_rtrim(words, characters=_MARKS)
        distinct = bare.dictionary_encode()
        parts = np.zeros((len(words), 2), np.int64)  # 0 is the empty word
        parts[:, 0] = self._number(_texts(distinct.dictionary))[distinct.indices.to_numpy()]
        length = pc.binary_length(bare).to_numpy()
        marked = np.flatnonzero(length < pc.binary_length(words).to_numpy())
        closed = self.closed[parts[marked, 0]]
        parts[marked[~closed], 0] = 0
        cuts = np.where(closed, length[marked], 0).tolist()
        parts[marked, 1] = self._number([word[cut:] for word, cut in zip(_texts(words.take(pa.array(marked))), cuts,
                                                                         strict=True)])
        return parts

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each UTF-8 text."""
        if len(self.numbers) > self.cached_words:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array([_lower(text) for text in texts], pa.string()))
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary).ravel()
        ids, ends = _joined(self.ids, self.begin, self.size, parts)
        ends = ends[::2]
        ids, ends = _joined(ids, ends[:-1], np.diff(ends), words.indices.to_numpy())
        ids, ends = ids.tobytes(), (ends[split.offsets.to_numpy()] * ids.itemsize).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def _texts(column: pa.Array) -> list[bytes]:
    return [text for _, some in text_slices(column) for text in some]
