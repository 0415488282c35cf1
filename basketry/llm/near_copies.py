"""Join documents whose sets of word shingles overlap, and name the groups that the links form.

Documents with equal sets are one text. Texts meet where they share a key of
minhash values; what meets directly or through others is searched together.
There, every text looks for partners by T-occurrence search (DivideSkip): it
needs a shingle overlap of at least T, so it counts only its short inverted
lists, keeps texts that already reach T less the number of long lists, and
probes the long lists for those by binary search. The overlap is then exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import per_document, text_groups
from basketry.llm.components import connected_components
from basketry.llm.joins import join_stored, stored
from basketry.llm.token_table import TokenTable, split_words, word_hashes

SHINGLE, PERCENT = 5, 80
#: 40 keys of 4 minhash values: texts with an overlap of 80 % share none with a chance of less than 1 in 1e9.
KEYS, VALUES = 40, 4
#: Texts that one task searches among each other. Larger groups are searched as pairs of such blocks.
BLOCK = 4_000

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 31, (KEYS * VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (KEYS * VALUES, 1), dtype=np.uint32)
_MIX = _draw.integers(1, 1 << 63, VALUES + SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(table: TokenTable, texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of the 5-word shingles of each lower-cased text; a shorter text is one shingle."""
    words, owners = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    hashes, _ = table.tokens(table.number(words))
    ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
    sets = []
    for text in np.split(hashes, ends[:-1]):
        width = min(len(text), SHINGLE)
        mixed = np.full(max(len(text) - SHINGLE + 1, min(len(text), 1)), width, dtype=np.uint64)
        for k in range(width):
            mixed = mixed + text[k : k + len(mixed)] * _MIX[k]
        mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed * _MIX[SHINGLE]))
    return sets


def minhash_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per group of minhash values of a non-empty set."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for start in range(0, len(short), 4096):
        part = (short[start : start + 4096] * _FACTORS + _SHIFTS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    mixed = (least.reshape(KEYS, VALUES).astype(np.uint64) * _MIX[:VALUES]).sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def overlap_links(first, second, common):
    """Whether sets of these sizes with so many common members link; numbers or arrays."""
    return 100 * common >= PERCENT * (first + second - common)


def _common(first: np.ndarray, second: np.ndarray) -> int:
    at = np.minimum(np.searchsorted(second, first), len(second) - 1)
    return int(np.count_nonzero(second[at] == first))


def links_among(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same texts as all links between the sets do.

    Most texts of a group of copies link to its first text at once. Only
    texts outside the largest group so far need a search: of two texts that
    are not yet connected, one lies outside it.
    """
    group, found, leaders = np.arange(len(sets)), [], []

    def link(i: int, j: int) -> None:
        if group[i] != group[j]:
            found.append((i, j))
            group[group == group[i]] = group[j]

    for i, own in enumerate(sets):
        for leader in leaders:
            if overlap_links(len(own), len(sets[leader]), _common(own, sets[leader])):
                link(i, leader)
                break
        else:
            leaders = [*leaders, i][-4:]
    of_largest = int(np.flatnonzero(group == np.bincount(group).argmax())[0])
    queries = np.flatnonzero(group != group[of_largest])
    if not len(queries):
        return found

    sizes = np.array([len(s) for s in sets])
    shingles, texts = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, texts = shingles[order], texts[order]
    for query in queries:
        if group[query] == group[of_largest]:  # linked meanwhile
            continue
        starts, ends = np.searchsorted(shingles, sets[query]), np.searchsorted(shingles, sets[query], side="right")
        by_length = np.argsort(ends - starts)
        starts, ends = starts[by_length], ends[by_length]
        least = ceil(PERCENT * sizes[query] / 100)
        long = min(least - 1, int(least / (0.05 * log2(ends[-1] - starts[-1] + 1) + 1)))
        short = len(starts) - long
        lengths = ends[:short] - starts[:short]
        lists = np.repeat(starts[:short] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        counts = np.bincount(texts[lists], minlength=len(sets))
        others = np.flatnonzero((counts >= max(least - long, 1)) & (group != group[query]))
        common = counts[others]
        for start, end in zip(starts[short:], ends[short:], strict=True) if len(others) else ():
            at = np.minimum(start + np.searchsorted(texts[start:end], others), end - 1)
            common += texts[at] == others
        for other in others[overlap_links(sizes[query], sizes[others], common)]:
            link(int(query), int(other))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows (part, text_id, text) of the same part."""
    table, part, ids, sets = TokenTable(word_hashes, np.uint64), None, [], []

    def links() -> pa.RecordBatch:
        pairs = links_among(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[side]] for pair in pairs], pa.int64()) for side in (0, 1)], names=["a", "b"])

    for batch in batches:
        for group in text_groups(batch):
            shingles = shingle_sets(table, [text or "" for text in group.column("text").to_pylist()])
            for now, text_id, own in zip(group.column("part").to_pylist(), group.column("text_id").to_pylist(), shingles, strict=True):
                if now != part:
                    yield links()
                    part, ids, sets = now, [], []
                if text_id not in ids[-1:]:
                    ids.append(text_id)
                    sets.append(own)
    yield links()


def _met(texts: DataFrame) -> DataFrame:
    """Edges from each text to the least text that shares one of its keys."""
    keyed = texts.select("text_id", F.explode("keys").alias("key"))
    least = stored(keyed.groupBy("key").agg(F.min("text_id").alias("least"), F.count("*").alias("texts")).where("texts > 1").drop("texts"))
    return join_stored(keyed, least, "key").where("least != text_id").select(F.col("least").alias("a"), F.col("text_id").alias("b")).distinct()


def _links(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Edges (a, b) between linked texts, enough to connect all that links connect."""
    met = connected_components(_met(texts)).withColumnsRenamed({"node": "text_id", "component": "together"})
    blocks = met.groupBy("together").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    parts = met.join(blocks, "together").withColumn("pair", F.explode(pairs))
    named = parts.select("text_id", F.xxhash64("together", "pair").alias("part")).join(texts.select("text_id", "first_id"), "text_id")
    searched = join_stored(documents.select(F.col("doc_id").alias("first_id"), "text"), stored(named), "first_id").select("part", "text_id", "text")
    return searched.repartition("part").sortWithinPartitions("part", "text_id").mapInArrow(_search, "a long, b long")


def group_near_copies(documents: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and the smallest doc_id that it reaches through links.

    Two documents link if their sets overlap by 80 % of their union or more. A
    document without words links with nothing. doc_id must tell documents
    apart; exact repeats of a row are allowed and returned each for itself. A
    row without doc_id belongs to a group only through an equal text.
    """
    opened: list[TokenTable] = []

    def measure(texts: list[str]) -> list[list]:
        opened[:] = opened or [TokenTable(word_hashes, np.uint64)]
        sets = shingle_sets(opened[0], texts)
        ids = [int.from_bytes(xxhash.xxh64_digest(s.tobytes()), "big", signed=True) if len(s) else None for s in sets]
        return [[len(s) for s in sets], ids, [minhash_keys(s) if len(s) else None for s in sets]]

    signed = stored(per_document(documents, "n_shingles long, text_id long, keys array<long>", measure))
    texts = stored(signed.where("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")))
    linked = connected_components(_links(documents, texts)).withColumnRenamed("node", "text_id")
    members = stored(linked.join(texts.select("text_id", "first_id"), "text_id"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(smallest, "component").select("text_id", "component_id")
    alone = texts.join(members.select("text_id"), "text_id", "left_anti").select("text_id", F.col("first_id").alias("component_id"))
    return join_stored(signed.drop("keys"), stored(grouped.union(alone)), "text_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of every group, the one with the smallest doc_id, unchanged.

    Exact repeats of a row count as copies too. Rows without a doc_id cannot be
    told apart and all stay.
    """
    grouped = stored(group_near_copies(documents).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows")))
    dropped = stored(grouped.where("component_id != doc_id or rows > 1").select("doc_id"))
    repeated = stored(grouped.where("component_id = doc_id and rows > 1").select("doc_id"))
    single = join_stored(documents, dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return single
    return single.unionByName(join_stored(documents, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
