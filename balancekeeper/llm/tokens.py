"""Token ids of whole columns of texts.

A text is cut before each space, every distinct word goes through the tokenizer once, and
the texts' ids are put together from the words' ids. A word that ends in punctuation is cut
again before it, as there are far fewer different words without it. The tokenizers' own splitting rules
never join what a single space separates, nor a letter with punctuation behind it, so the ids equal
those of the whole text. Texts in which that does not hold (a space after other white space, the marker
below) are encoded as they are.
"""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balancekeeper.llm.buffers import ranges

# Stands between words in a call of the tokenizer; texts that hold it are encoded whole.
_MARK = "\x01"
_WORDS_PER_CALL = 64
_TEXTS_AT_ONCE = 64
# Where a space follows other white space, cutting before it could change the ids.
_UNSAFE = "[\\t-\\r\\x{85}\\p{Z}] |^ |" + _MARK
# Letters and what follows them from the first punctuation mark on. Before the mark stands a letter that
# stays a single one when a tokenizer normalises it.
_LETTERS_AND_REST = "(?s)^(?P<letters>\\p{L}*[A-Za-zÀ-ÖØ-öø-ÿ])(?P<rest>[!-/:-@\\[-`{-~].*)$"
# Stands for the letters before such a rest.
_LETTER = "a"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes Arrow string columns with the tokenizer definition ``text`` (its JSON).

    Up to ``remembered`` words are kept between calls.
    """

    def __init__(self, text: str, remembered: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.remembered = remembered
        self.mark, letter = self._ids([" " + _MARK, " " + _LETTER])
        self.letter_ids = len(letter)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.pool, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # An encoding takes many times the memory of its ids, so only a few exist at once.
        return [np.array(e.ids, np.int32) for i in range(0, len(texts), _TEXTS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + _TEXTS_AT_ONCE], add_special_tokens=False)]

    def _learn(self, new: pa.Array) -> None:
        """Encode new words, each with a space before it, and add them to the pool."""
        words, between = new.to_numpy(zero_copy_only=False).tolist(), " " + _MARK
        calls = [f" {(between + ' ').join(words[i:i + _WORDS_PER_CALL])}{between}"
                 for i in range(0, len(words), _WORDS_PER_CALL)]
        flat = np.concatenate(self._ids(calls))
        last = np.flatnonzero(flat == self.mark[-1])
        keep = np.ones(len(flat), bool)
        keep[(last[:, None] - np.arange(len(self.mark))).ravel()] = False
        end = last + 1 - len(self.mark) * np.arange(1, len(last) + 1)
        self.known = pa.concat_arrays([self.known, new])
        self.at = np.concatenate((self.at, self.at[-1] + end))
        self.pool = np.concatenate((self.pool, flat[keep]))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, each with a space before it, in a row and the offset of each word's ids."""
        cut = pc.extract_regex(words, _LETTERS_AND_REST)
        has_rest = pc.is_valid(cut)
        rests = pc.binary_join_element_wise(_LETTER, pc.struct_field(cut, "rest").filter(has_rest), "")
        parts = pa.concat_arrays([pc.if_else(has_rest, pc.struct_field(cut, "letters"), words), rests]).dictionary_encode()
        if len(self.known) > self.remembered:
            self._forget()
        # Looking up the many known words among the few new ones needs only a small hash table.
        found = pc.index_in(self.known, value_set=parts.dictionary)
        place = np.full(len(parts.dictionary), -1, np.int64)
        place[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        new = place < 0
        if new.any():
            place[new] = len(self.known) + np.arange(np.count_nonzero(new))
            self._learn(parts.dictionary.filter(pa.array(new)))
        which = place[parts.indices.to_numpy()]
        start, end = self.at[which], self.at[which + 1]
        start[len(words):] += self.letter_ids
        word = np.concatenate((np.arange(len(words)), np.flatnonzero(has_rest.to_numpy(zero_copy_only=False))))
        order = np.argsort(word, kind="stable")  # a word's rest follows its letters
        size = np.bincount(word, end - start, len(words)).astype(np.int64)
        return self.pool[ranges(start[order], (end - start)[order])], np.concatenate(([0], np.cumsum(size)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the offset of each text's ids; null is the empty text."""
        if not len(column):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, _UNSAFE)
        pieces = pc.split_pattern(pc.if_else(whole, "", column), " ")
        count = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = pieces.flatten().dictionary_encode()
        pool, at = self._words(flat.dictionary)
        which = flat.indices.to_numpy()
        # A text's first word has no space before it, so it is encoded by itself, as are
        # whole texts that cannot be cut.
        heads = self._ids(pc.if_else(whole, column, pc.list_element(pieces, 0)).to_pylist())
        first = np.cumsum(count) - count
        size = at[which + 1] - at[which]
        size[first] = [len(h) for h in heads]
        # Words come from the pool, heads from the ids put behind it.
        start = at[which]
        start[first] = len(pool) + np.cumsum(size[first]) - size[first]
        source = np.concatenate([pool, *heads])
        ends = np.concatenate(([0], np.cumsum(size)))
        return source[ranges(start, size)], ends[np.concatenate((first, [len(which)]))]


def worker_encoder(definition: str) -> Encoder:
    """This worker process's encoder, which keeps the words it knows from task to task."""
    # This module is shipped by value, so its own globals start anew in every task.
    encoders = sys.__dict__.setdefault("_token_encoders", {})
    key = zlib.crc32(definition.encode())
    if key not in encoders:
        encoders.clear()
        encoders[key] = Encoder(definition)
    return encoders[key]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return (np.insert(ids, offsets[1:], end_id).astype(np.int32),
            offsets + np.arange(len(offsets)))
