"""Count the tokens of texts under a unigram vocabulary, scoring shared word beginnings once.

The best segmentation of a word into vocabulary pieces is a dynamic program
over its prefixes: the score of a prefix never depends on what follows. The
distinct words of a batch are therefore walked as a trie. Sorted words visit
it depth first, each word resumes from the scores of the prefix it shares with
its neighbour, and the count at its last character is stored for the word.
"""

from __future__ import annotations

from functools import lru_cache
from math import log
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame

from basketry.llm.batches import per_document
from basketry.llm.token_table import TokenTable, split_words

#: sentencepiece writes a word's preceding space as this character.
WORD_START = "▁"


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[dict, float]:
    """The vocabulary as a trie of reversed pieces with log-probabilities at their ends, and the score of a byte.

    Public BPE vocabularies rank their pieces but state no probabilities; by
    Zipf's law a piece's probability falls as one over its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ends: dict = {}
    size = model.get_piece_size()
    for rank in range(size):
        if not (model.is_byte(rank) or model.is_control(rank) or model.is_unknown(rank)):
            node = ends
            for letter in reversed(model.id_to_piece(rank)):
                node = node.setdefault(letter, {})
            node[""] = -log(rank + 1)
    return ends, -2 * log(size)


def count_word_tokens(words: list[str], vocabulary: str) -> list[int]:
    """Tokens of each distinct word, with its preceding space, in its likeliest segmentation.

    A character that no piece holds counts as one token per UTF-8 byte. Of
    equally likely segmentations the one whose last piece is shorter counts.
    """
    ends, byte_score = _pieces(vocabulary)
    counts, before = dict.fromkeys(words, 0), ""
    scores, tokens = [0.0], [0]
    for word in sorted(counts):
        spelled = WORD_START + word
        shared = len(commonprefix((before, spelled)))
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared, len(spelled)):
            width = len(spelled[end].encode("utf-8", "surrogatepass"))
            best, count = scores[end] + width * byte_score, tokens[end] + width
            node, start = ends, end
            while start >= 0 and (node := node.get(spelled[start])) is not None:
                if (score := node.get("")) is not None and scores[start] + score > best:
                    best, count = scores[start] + score, tokens[start] + 1
                start -= 1
            scores.append(best)
            tokens.append(count)
        counts[word], before = tokens[-1], spelled
    return [counts[word] for word in words]


@lru_cache(maxsize=2)
def _counted(vocabulary: str) -> TokenTable:
    """Holds one entry per word: its token count."""
    return TokenTable(lambda words: (np.array(count_word_tokens(words, vocabulary), dtype=np.uint32), np.ones(len(words), dtype=np.int64)))


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its words, its tokens and the most tokens that one of its words takes.

    vocabulary: path of a sentencepiece model, readable on every machine. Words
    are stretches without ASCII white space. A null or empty text has none.
    Repeated rows are counted each for itself.
    """

    def measure(texts: list[str]) -> list[np.ndarray]:
        table = _counted(vocabulary)
        words, owners = split_words(texts)
        counts, _ = table.tokens(table.number(words))
        longest = np.zeros(len(texts), dtype=np.int64)
        np.maximum.at(longest, owners, counts)
        return [np.bincount(owners, minlength=len(texts)), np.bincount(owners, counts, len(texts)).astype(np.int64), longest]

    return per_document(documents, "n_words long, n_tokens long, most_word_tokens long", measure)
