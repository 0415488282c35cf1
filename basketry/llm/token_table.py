"""Tokenise by looking pieces of text up in a growing table, so that each distinct piece is encoded once."""

from __future__ import annotations

import json
import os
import re
import weakref
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: A table is emptied when it holds so many pieces or characters.
MOST_PIECES, MOST_CHARACTERS = 400_000, 32 << 20


class _Numbers(dict):
    """Numbers pieces in the order of their first use."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class TokenTable:
    """Token ids of pieces of text. `encode` turns new pieces into their ids in a row and the number of ids of each."""

    #: Every table that is still in use in this process.
    opened: weakref.WeakSet = weakref.WeakSet()

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], dtype: type = np.uint32):
        self.encode, self.dtype = encode, dtype
        self._clear()
        self.opened.add(self)

    def _clear(self) -> None:
        self.numbers, self.characters = _Numbers(), 0
        self.lengths = self.starts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.dtype)

    def number(self, pieces: pa.StringArray) -> np.ndarray:
        """A number for each piece, equal for equal pieces of this call."""
        if len(self.numbers) > MOST_PIECES or self.characters > MOST_CHARACTERS:
            self._clear()
        coded, known = pieces.dictionary_encode(), len(self.numbers)
        distinct = coded.dictionary.to_pylist()
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        if new := [distinct[i] for i in np.flatnonzero(numbers >= known)]:
            ids, lengths = self.encode(new)
            self.characters += sum(map(len, new))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.starts = np.cumsum(self.lengths) - self.lengths
        return numbers[np.asarray(coded.indices)]

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered pieces in a row, and how many each piece has."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[at], lengths


def release_tables() -> None:
    """Empty all tables, so that a worker process does not carry them from one stage into the next."""
    for table in TokenTable.opened:
        table._clear()
    pa.default_memory_pool().release_unused()


def split_words(texts: list[str] | pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The stretches without ASCII white space of all texts in a row, and the text that each belongs to."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words, owners = split.flatten(), np.asarray(pc.list_parent_indices(split))
    filled = pc.not_equal(words, "")
    return words.filter(filled), owners[np.asarray(filled)]


def word_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For a table that holds the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64), np.ones(len(words), dtype=np.int64)


_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNEVEN_SPACE = r" (?:\s|\Z)"


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tuple[Callable[[str], list[int]], np.ndarray, re.Pattern]:
    """An encoder for the byte-level BPE vocabulary of a tokenizers file, the bytes of each token, and a pattern of texts to encode in one go.

    Special tokens written out in a text get their own ids.

    tiktoken gives the same ids as the file's own library at a multiple of the speed.
    """
    import tiktoken

    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): number for token, number in content["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = re.compile("|".join([_UNEVEN_SPACE, *map(re.escape, special)]))
    return lambda text: encoding.encode(text, allowed_special="all"), sizes, whole


@lru_cache(maxsize=4)
def _spaced_words(path: str) -> TokenTable:
    whole, sizes, _ = byte_bpe(path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(whole(" " + " ".join(words)), dtype=np.uint32)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        last = np.searchsorted(np.cumsum(sizes[ids]), word_ends)
        return ids, np.diff(last, prepend=-1)

    return TokenTable(encode)


def encode_texts(path: str, texts: list[str]) -> list[np.ndarray]:
    """Token ids of whole texts.

    No token of this vocabulary reaches over the start of a space that stands
    before a visible character. Texts are cut there, and each distinct
    stretch is encoded once. A text with a space before other white space
    or at its end, or with a special token, is encoded in one go instead.
    """
    (whole, _, in_one_go), table = byte_bpe(path), _spaced_words(path)
    halves = [(text, "", "") if in_one_go.search(text) else text.partition(" ") for text in texts]
    words = pc.split_pattern(pa.array([rest if space else None for _, space, rest in halves], pa.string()), " ")
    ids, lengths = table.tokens(table.number(words.flatten()))
    word_ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0), dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], word_ends])]
    return [np.concatenate([np.array(whole(first), dtype=np.uint32), ids[ends[i] : ends[i + 1]]]) for i, (first, _, _) in enumerate(halves)]
