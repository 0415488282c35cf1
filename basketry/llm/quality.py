"""Judge documents by word rules and by how well public vocabularies fit them.

Natural text of a language needs a typical number of characters per token,
seldom falls back to single bytes and spreads over many tokens. Markup debris,
shouting, encoded data and endless repeats leave these bands. Every distinct
word is tokenised once per worker.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from basketry.llm.batches import kept_documents, per_document
from basketry.llm.token_table import TokenTable, split_words

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
FEWEST_WORDS, REPEATED_PERCENT = 10, 20


class Band(NamedTuple):
    """Accepted fertility of a language: characters per token, share of byte tokens, bits of token entropy."""

    fewest_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Figures of texts under so many tokens scatter more the shorter they are; the bands widen with them.
STEADY_TOKENS = 200
#: How much each bound gives way when the scatter has doubled; for entropy, as a share of the most that so many tokens can have.
WIDENING = Band(1.6, 6.0, 0.5, 0.05)
#: The lower bounds lie just under the values of clean web text; natural prose lies well above them.
BANDS = {"en": Band(2.0, 6.0, 0.02, 5.9), "de": Band(2.03, 6.0, 0.02, 5.9), "fr": Band(1.72, 6.0, 0.02, 5.9), "es": Band(1.78, 6.0, 0.02, 5.75)}
#: Other languages, in scripts that the vocabulary may know little of.
OTHER_BAND = Band(0.3, 8.0, 0.95, 3.0)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[TokenTable, np.ndarray]:
    """Tokens of single words, and which tokens stand for a byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = model.encode(words, num_threads=1)
        return np.array([i for ids in encoded for i in ids], dtype=np.uint32), np.array([len(ids) for ids in encoded], dtype=np.int64)

    return TokenTable(encode), np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def repeated_words(words: np.ndarray) -> int:
    """Words inside 5-word windows that occur twice or more in the sequence of word numbers."""
    if len(words) < 6:
        return 0
    # A window repeats only if its first and its last three words do.
    if words.max() < 1 << 21:
        triples = words[:-2] << 42 | words[1:-1] << 21 | words[2:]
    else:
        pairs = np.unique(words[:-1] << 32 | words[1:], return_inverse=True)[1]
        triples = pairs[:-1] << 32 | words[2:]
    ordered = np.sort(triples)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(triples, twice)
    starts = np.flatnonzero(again[:-2] & again[2:])
    if not len(starts):
        return 0
    order = np.lexsort((triples[starts + 2], triples[starts]))
    first, last = triples[starts][order], triples[starts + 2][order]
    equal = (first[1:] == first[:-1]) & (last[1:] == last[:-1])
    starts = starts[order[np.append(equal, False) | np.insert(equal, 0, False)]]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + 5, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _entropies(owners: np.ndarray, tokens: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Bits of entropy of the tokens of each text."""
    keys = np.sort(owners.astype(np.int64) << 32 | tokens)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(starts, append=len(keys))
    weighted = np.bincount(keys[starts] >> 32, weights=counts * np.log2(counts), minlength=len(totals))
    return np.log2(np.maximum(totals, 1)) - weighted / np.maximum(totals, 1)


def _fits(bands: np.ndarray, n_tokens: np.ndarray, chars_per_token: np.ndarray, byte_share: np.ndarray, entropy: np.ndarray) -> np.ndarray:
    """Whether the figures of each text lie in its band, widened for short texts."""
    fewest, most, most_bytes, least_entropy = bands.T
    tokens = np.clip(n_tokens, 2, STEADY_TOKENS)
    wider = np.sqrt(STEADY_TOKENS / tokens) - 1
    # A short text cannot reach the entropy of a long one, so its bound shrinks with the entropy of as many different tokens.
    least_entropy = (least_entropy / np.log2(STEADY_TOKENS) - WIDENING.least_entropy * wider) * np.log2(tokens)
    fits = (chars_per_token >= fewest - WIDENING.fewest_chars * wider) & (chars_per_token <= most + WIDENING.most_chars * wider)
    return fits & (byte_share <= most_bytes + WIDENING.most_bytes * wider) & (entropy >= least_entropy)


def measure_texts(texts: list[str], languages: list[str | None], vocabulary: str) -> dict[str, np.ndarray | list]:
    """The rule counts, the fertility figures and the verdict of each text."""
    table, is_byte = _vocabulary(vocabulary)
    words, owners = split_words(texts)
    numbers = table.number(words)
    tokens, lengths = table.tokens(numbers)

    total = lambda where, weights=None: np.bincount(where, weights=weights, minlength=len(texts)).astype(np.int64)
    n_words, n_tokens = total(owners), total(owners, lengths)
    token_owners = np.repeat(owners, lengths)
    ends = np.cumsum(n_words)
    found = {
        "n_words": n_words,
        "word_chars": np.array([len(text) - sum(map(text.count, WHITE_SPACE)) for text in texts], dtype=np.int64),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [repeated_lines(text) for text in texts],
        "n_repeat_words": np.array([repeated_words(numbers[end - n : end]) for end, n in zip(ends, n_words, strict=True)], dtype=np.int64),
    }
    found["base_failed"] = (n_words < FEWEST_WORDS) | (100 * found["n_repeat_words"] > REPEATED_PERCENT * n_words)
    found["chars_per_token"] = found["word_chars"] / np.maximum(n_tokens, 1)
    found["byte_share"] = total(token_owners, is_byte[tokens]) / np.maximum(n_tokens, 1)
    found["token_entropy"] = _entropies(token_owners, tokens, n_tokens)
    bands = np.array([BANDS.get(language, OTHER_BAND) for language in languages]).reshape(-1, 4)
    found["kept"] = ~found["base_failed"] & _fits(bands, n_tokens, found["chars_per_token"], found["byte_share"], found["token_entropy"])
    return found


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "chars_per_token double, byte_share double, token_entropy double, kept boolean"
)


def measure_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the rule counts, fertility figures and whether it is kept.

    vocabulary: path of a sentencepiece model with byte fallback, readable on
    every machine. A null or empty text has no words and is not kept. A null or
    unlisted language gets the widest band. Repeated rows are judged each for
    itself.
    """
    return per_document(documents, MEASURES, lambda texts, languages: list(measure_texts(texts, languages, vocabulary).values()), reads=["lang"])


def good_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of documents that `measure_documents` keeps, unchanged. A null text has no words, so its row is dropped."""
    return kept_documents(documents, lambda texts, languages: measure_texts(texts, languages, vocabulary)["kept"], reads=["lang"])
