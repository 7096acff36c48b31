"""Token ids of whole texts, computed once per distinct word instead of once per occurrence.

A byte-pair tokenizer first cuts a text into words and then encodes each word by itself. Texts are
therefore cut at spaces, each distinct part is encoded by the `tokenizers` library, and the ids are
gathered back in text order. The result equals encoding every text whole.
"""

from __future__ import annotations

import array
import functools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words, without the punctuation after them, that a worker keeps of late; twice as many are held at most.
CACHED_WORDS = 250_000
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TAIL = ".,;:!?#$%&*|"
# Punctuation after a letter or digit always starts a word of its own.
_WORD_END = r"[\p{L}\p{N}]$"
_LATIN_WORD = r"^[0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+$"


# How byte-level files write the two bytes of a Latin letter beyond ASCII.
_BYTES = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x100)}


def _is_latin(word: str) -> bool:
    return word.isascii() or max(word) < "\u0100"


def _values(values: pa.Array) -> list:
    """The values of an array without nulls; several times as fast as `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Pieces(NamedTuple):
    """Ids of many pieces of text in one array, and where those of each begin and how many they are."""

    ids: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, encoded: list[bytes], width: int) -> Pieces:
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // width
        return cls(np.frombuffer(b"".join(encoded), f"<u{width}"), np.cumsum(sizes) - sizes, sizes)

    def with_more(self, other: Pieces) -> Pieces:
        return Pieces(np.concatenate((self.ids, other.ids)), np.concatenate((self.begins, other.begins + len(self.ids))),
                      np.concatenate((self.sizes, other.sizes)))

    def joined(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces named by `index`, one after another, and where each begins (one more entry at the end)."""
        n = self.sizes[index]
        ends = np.concatenate(([0], np.cumsum(n)))
        at = np.repeat((self.begins[index] - ends[:-1]).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        return self.ids[at], ends


@functools.lru_cache(maxsize=4)
def text_encoder(path: str, names_as_text: bool = False) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path, names_as_text)


class TextEncoder:
    """Encodes texts with a tokenizer file whose words end at spaces.

    That holds for byte-level byte-pair files, where a space belongs to the word after it, and for
    files that drop white space. As in the library, the name of a special token inside a text gives that
    token, unless `names_as_text` is set.
    """

    def __init__(self, path: str, names_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_as_text
        self.spaced = self._ids(" a") != self._ids("a")
        self.folds_case = self._ids("A") == self._ids("a")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if not (names_as_text and t.special)]
        double = [f" {_SPACE}|{_SPACE} $"] if self.spaced else []  # runs of white space are words too, and may span a cut
        self.uncut = "|".join(names + double)
        self.words, self.earlier_words, self.tails = {}, {}, {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, ids: list[int]) -> bytes:
        return array.array("H" if self.width == 2 else "I", ids).tobytes()

    def _encode_new(self, words: list[str]) -> None:
        """Words of Latin letters need no further cutting and go straight to the file's merge rules."""
        merge, lead = self.tokenizer.model.tokenize, "\u0120" if self.spaced else ""
        rest = []
        for w in words:
            if w.isalpha() and _is_latin(w):
                self.words[w] = self._packed([t.id for t in merge(lead + (w if w.isascii() else w.translate(_BYTES)))])
            else:
                rest.append(w)
        lead = " " if self.spaced else ""
        encoded = self.tokenizer.encode_batch_fast([lead + w for w in rest], add_special_tokens=False)
        self.words.update((w, self._packed(e.ids)) for w, e in zip(rest, encoded))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of different words; those not asked for lately are forgotten."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.earlier_words = {}, self.words
        known, earlier, new = self.words, self.earlier_words, []
        for word in [w for w in words if w not in known]:
            if (ids := earlier.get(word)) is None:
                new.append(word)
            else:
                known[word] = ids
        self._encode_new(new)
        return [known[w] for w in words]

    def _encode_tails(self, tails: list[str]) -> list[bytes]:
        if len(self.tails) > CACHED_WORDS:
            self.tails = {}
        for tail in tails:
            if tail not in self.tails:
                self.tails[tail] = self._packed(self._ids(tail))
        return [self.tails[t] for t in tails]

    def _encode_parts(self, parts: pa.Array) -> Pieces:
        """Ids of each part, with the space before it where spaces count: those of its word and of the punctuation after it."""
        stems = pc.utf8_rtrim(parts, characters=_TAIL)
        words = pc.if_else(pc.match_substring_regex(stems, _WORD_END), stems, parts)
        sizes = pc.utf8_length(words)
        ended = pc.less(sizes, pc.utf8_length(parts))
        tails = [p[n:] for p, n in zip(_values(parts.filter(ended)), _values(sizes.filter(ended)))]
        tails = pa.array(tails, pa.string()).dictionary_encode()
        if self.folds_case:
            words = pc.if_else(pc.match_substring_regex(words, _LATIN_WORD), pc.utf8_lower(words), words)
        words = words.dictionary_encode()
        encoded = self._encode_words(_values(words.dictionary))
        # Every part is a word and a tail; most tails are empty.
        index = np.full((len(parts), 2), len(encoded))
        index[:, 0] = words.indices
        index[np.asarray(ended), 1] = np.asarray(tails.indices) + len(encoded) + 1
        encoded += [b"", *self._encode_tails(_values(tails.dictionary))]
        ids, ends = Pieces.of(encoded, self.width).joined(index.ravel())
        return Pieces(ids, ends[:-1:2], np.diff(ends[::2]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and per text the position of its first id (one more entry at the end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, self.uncut) if self.uncut else pa.array(np.zeros(len(texts), bool))
        whole = dict(zip(np.flatnonzero(np.asarray(odd)), texts.filter(odd).to_pylist()))
        texts = pc.if_else(odd, "", texts)
        split = pc.split_pattern(texts, " ")
        offsets = np.asarray(split.offsets, np.int64)
        coded = split.flatten().dictionary_encode()
        index = np.array(coded.indices, np.int32)
        # The first part of a text has no space before it; a text that can't be cut is a part by itself.
        apart = np.arange(len(texts)) if self.spaced else np.array([*whole], np.int64)
        first = offsets[apart]
        firsts = coded.dictionary.take(pa.array(index[first])).to_pylist()
        index[first] = len(coded.dictionary) + np.arange(len(first))
        firsts = [self._packed(self._ids(whole.get(i, part))) for i, part in zip(apart.tolist(), firsts)]
        ids, ends = self._encode_parts(coded.dictionary).with_more(Pieces.of(firsts, self.width)).joined(index)
        return ids, ends[offsets]
