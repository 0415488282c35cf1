"""Find passages that documents share, word for word or with small changes, and cut out the later ones.

Sampled runs of eight words are the seeds of a match. Each seed is matched with
its first occurrence in the corpus, so a passage in a million documents
gives a million matches, not their square. That document may hold just a part
of the passage. So where neighbouring seeds lead to different documents, or one
document holds too few of them in a row, every run of the least length of a
passage is matched with its own first occurrence too. Seeds that still lie in
no passage are then matched with all their other earlier occurrences that have
enough equal words around them. A line that many texts hold does not make them
alike: only occurrences that also share words beyond a differing one are
compared. The matches of two documents are
chained in order, a Fenwick tree finding each match's best predecessor under
gap costs. Chains are then aligned word by word along their matches and past
their ends, and split where too many words differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import per_document, text_groups
from basketry.llm.joins import ROW_BYTES, join_stored, stored
from basketry.llm.token_table import TokenTable, release_tables, split_words, word_hashes

SEED, WINDOW = 8, 16
#: A passage counts from so many equal words on, which must make up so much of the longer side.
LEAST_WORDS, LEAST_SHARE = 40, 0.8
#: Cost of each word between two matches of a chain, on either side; a match is worth its SEED words.
GAP_COST = 0.1
#: Words beyond a chain's ends that the alignment may take in, and what a differing word costs there.
REACH, DIFFERENCE = 32, 3
#: Words on either side of a seed that a passage of LEAST_WORDS equal words can reach.
AROUND = int(LEAST_WORDS / LEAST_SHARE) - SEED
#: Passages with changed words go on for so many equal words somewhere beyond a differing one, as that costs DIFFERENCE.
BEYOND = DIFFERENCE + 1
#: A text is read once for its chains among so many neighbouring ones, and its words are handed on in batches of about so many.
CHAIN_BLOCK, BATCH_WORDS = 4096, 1 << 19

_MIX = np.random.default_rng(5).integers(1, 1 << 63, SEED + 1, dtype=np.uint64) | np.uint64(1)
_LONG_MIX = np.random.default_rng(6).integers(1, 1 << 63, LEAST_WORDS, dtype=np.uint64) | np.uint64(1)


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the sampled runs: the least hash of every WINDOW neighbouring runs, so equal texts give equal seeds.

    Text that repeats itself gives the same key again and again. There, one
    seed per WINDOW words is kept, and its key also says how far into the
    repetition it lies: only repetitions of at least that length share it.
    """
    count = len(words) - SEED + 1
    if count < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(SEED):
        mixed = mixed + words[k : k + count] * _MIX[k]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX[SEED]
    least = np.lib.stride_tricks.sliding_window_view(mixed, min(WINDOW, count)).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    keys = mixed[places]
    new = np.append(True, keys[1:] != keys[:-1])
    steps = (places - places[new][np.cumsum(new) - 1]) // WINDOW
    kept = new | (np.diff(steps, prepend=-1) != 0)
    keys = keys[kept] + steps[kept].astype(np.uint64) * _MIX[0]
    return keys.view(np.int64), places[kept].astype(np.int32)


def long_runs(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of all runs of LEAST_WORDS words that hold both seeds of a pair, which start at `left` and `right`.

    Where text repeats itself within WINDOW words only the first run is
    given; the keys of its seeds tell the length of the repetition.
    """
    count = len(words) - LEAST_WORDS + 1
    change = np.zeros(count + 1, dtype=np.int64)
    starts, ends = np.maximum(right - (LEAST_WORDS - SEED), 0), np.minimum(left + 1, count)
    np.add.at(change, starts[starts < ends], 1)
    np.add.at(change, ends[starts < ends], -1)
    at = np.flatnonzero(np.cumsum(change)[:-1])
    keys = np.zeros(len(at), dtype=np.uint64)
    for k in range(LEAST_WORDS):
        keys += words[at + k] * _LONG_MIX[k]
    order = np.argsort(keys, kind="stable")
    again = (np.diff(keys[order]) == 0) & (np.diff(at[order]) <= WINDOW)
    kept = np.sort(order[~np.append(False, again)[: len(order)]])
    return keys[kept].view(np.int64), at[kept].astype(np.int32)


def chains(here: list[int], there: list[int]) -> list[list[int]]:
    """Numbers of the matches in each chain: matches that follow one another on both sides, best chains first.

    here, there: places of each match, sorted by `here`. Ties go to the earlier match.
    """
    rank = {place: i + 1 for i, place in enumerate(sorted(set(there)))}
    best_to = [(-1e18, -1)] * (len(rank) + 1)  # Fenwick tree of the best (score with refunded gaps, match) up to a rank
    scores, before, waiting = [], [], []
    for i, (x, y) in enumerate(zip(here, there, strict=True)):
        while waiting and here[waiting[0]] < x:
            j = waiting.pop(0)
            entry, at = (scores[j] + GAP_COST * (here[j] + there[j]), -j), rank[there[j]]
            while at < len(best_to):
                best_to[at] = max(best_to[at], entry)
                at += at & -at
        at, best = rank[y] - 1, (-1e18, -1)
        while at:
            best = max(best, best_to[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        scores.append(SEED + max(gain, 0.0))
        before.append(-best[1] if gain > 0 else -1)
        waiting.append(i)
    free, found = [True] * len(here), []
    for end in sorted(range(len(here)), key=lambda i: (-scores[i], i)):
        chain = []
        while end >= 0 and free[end]:
            free[end] = False
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def _extended(equal: np.ndarray, difference: float) -> tuple[int, int]:
    """How far to follow a run of word comparisons outwards for the best balance of equal and differing words, and the equal ones."""
    balance = np.cumsum(np.where(equal, 1, -difference))
    taken = int(balance.argmax()) + 1 if len(balance) and balance.max() > 0 else 0
    return taken, int(np.count_nonzero(equal[:taken]))


def _equal_steps(here: np.ndarray, there: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Equal words from the start of each match to the start of the next.

    Between two matches that lie on different diagonals, words follow the first
    diagonal up to the point that gives the most equal words, then the second.
    """
    equal = np.zeros(len(x) - 1, dtype=np.int64)
    for i in range(len(equal)):
        width, other = x[i + 1] - x[i], y[i + 1] - y[i]
        shared = min(width, other)
        first = here[x[i] : x[i] + shared] == there[y[i] : y[i] + shared]
        if width == other:
            equal[i] = np.count_nonzero(first)
        else:
            second = here[x[i + 1] - shared : x[i + 1]] == there[y[i + 1] - shared : y[i + 1]]
            equal[i] = (np.append(0, np.cumsum(first)) + np.append(np.cumsum(second[::-1])[::-1], 0)).max()
    return equal


def _stretches(opens: np.ndarray, closes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last match of disjoint stretches, the longest first, in which every row of `closes` at the last reaches `opens` at the first."""
    waiting = [(0, opens.shape[1])]
    while waiting:
        start, end = waiting.pop()
        first, last = opens[:, start:end], closes[:, start:end]
        least, most = np.minimum.accumulate(first, axis=1)[:, :-1], np.maximum.accumulate(last[:, ::-1], axis=1)[:, -2::-1]
        # No stretch can cross a gap where even the best end falls short of the best start.
        edges = [start, *(np.flatnonzero((most < least).any(axis=0)) + start + 1), end]
        if len(edges) > 2:
            waiting += zip(edges[:-1], edges[1:], strict=True)
            continue
        for size in range(end - start, 0, -1):
            fits = (last[:, size - 1 :] >= first[:, : end - start - size + 1]).all(axis=0)
            if fits.any():
                at = start + int(fits.argmax())
                yield at, at + size - 1
                waiting += [part for part in ((start, at), (at + size, end)) if part[0] < part[1]]
                break


def align(here: np.ndarray, there: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Start and end on both sides and the equal words of each passage along a chain.

    here, there: word hashes. x, y: places of the chain's matches in them. A
    chain with too many differing words is split into the longest stretches
    that have few enough.
    """
    equal = np.append(0, np.cumsum(_equal_steps(here, there, x, y)))

    def before(i: int, difference: float) -> tuple[int, int]:
        room = max(0, min(REACH, *((x[i] - x[i - 1] - SEED, y[i] - y[i - 1] - SEED) if i else (x[0], y[0]))))
        return _extended((here[x[i] - room : x[i]] == there[y[i] - room : y[i]])[::-1], difference)

    def after(i: int, difference: float) -> tuple[int, int]:
        left, right = x[i] + SEED, y[i] + SEED
        room = max(0, min(REACH, *((x[i + 1] - left, y[i + 1] - right) if i + 1 < len(x) else (len(here) - left, len(there) - right))))
        return _extended(here[left : left + room] == there[right : right + room], difference)

    def passage(first: int, last: int, difference: float) -> tuple[int, int, int, int, int]:
        (ahead, equal_ahead), (behind, equal_behind) = before(first, difference), after(last, difference)
        n_equal = equal[last] - equal[first] + SEED + equal_ahead + equal_behind
        return int(x[first] - ahead), int(x[last] + SEED + behind), int(y[first] - ahead), int(y[last] + SEED + behind), int(n_equal)

    def alike(found: tuple[int, int, int, int, int]) -> bool:
        return found[4] >= LEAST_SHARE * max(found[1] - found[0], found[3] - found[2])

    whole = passage(0, len(x) - 1, DIFFERENCE)
    if alike(whole):
        return [whole]
    # At this cost, words taken in at the ends never lower the share below the least.
    fair = LEAST_SHARE / (1 - LEAST_SHARE)
    gains = np.array([[n - LEAST_SHARE * taken for taken, n in (before(i, fair), after(i, fair))] for i in range(len(x))]).T
    surplus = equal - LEAST_SHARE * np.stack([x, y])
    found = []
    for first, last in _stretches(surplus - gains[0], surplus + gains[1] + SEED * (1 - LEAST_SHARE) + 1e-6):
        wide = passage(first, last, DIFFERENCE)
        found.append(wide if alike(wide) else passage(first, last, fair))
    return found


def _word_hashes(table: TokenTable, texts: list[str]) -> list[np.ndarray]:
    words, owners = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    hashes, _ = table.tokens(table.number(words))
    return np.split(hashes, np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the matches (doc_id, other_id, at, other_at), sorted in this order."""
    names = ["doc_id", "other_id", "places", "other_places"]
    pair, here, there = None, [], []

    def rows() -> Iterator[tuple]:
        for chain in chains(here, there) if here else []:
            yield *pair, [here[i] for i in chain], [there[i] for i in chain]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = (ids[0], ids[1], pa.list_(pa.int32()), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names=names)

    for batch in batches:
        ids, found = (batch.schema.field(0).type, batch.schema.field(1).type), []
        for doc, other, x, y in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (doc, other) != pair:
                found += rows()
                pair, here, there = (doc, other), [], []
            here.append(x)
            there.append(y)
        yield batch_of(found)
    if pair:
        yield batch_of(list(rows()))


def _sides(documents: DataFrame, chained: DataFrame, id_column: str, places: str) -> DataFrame:
    """For each chain the word hashes around it on one side, and where they start."""
    span = F.struct("chain_id", F.element_at(places, 1).alias("first"), F.element_at(places, -1).alias("last"))
    block = F.floor(F.col("chain_id") / CHAIN_BLOCK).alias("block")
    spans = stored(chained.groupBy(F.col(id_column).alias("doc_id"), block).agg(F.collect_list(span).alias("spans")).drop("block"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, held = TokenTable(word_hashes, np.uint64), [], 0
        kinds = {"chain_id": pa.int64(), "start": pa.int32(), "words": pa.list_(pa.int64())}
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))
        for group in (group for batch in batches for group in text_groups(batch)):
            for hashes, found in zip(_word_hashes(table, group.column("text").to_pylist()), group.column("spans"), strict=True):
                for chain in found.as_py():
                    start = max(0, chain["first"] - REACH)
                    # A copy, so that a short cut does not keep the hashes of a long text.
                    rows.append((chain["chain_id"], start, hashes[start : chain["last"] + SEED + REACH].view(np.int64).copy()))
                    held += len(rows[-1][2])
                    if held > BATCH_WORDS:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)
        release_tables()

    joined = join_stored(documents.select("doc_id", "text").where("text is not null"), spans, "doc_id", row_bytes=ROW_BYTES + 24 * F.size("spans"))
    return joined.select("spans", "text").mapInArrow(cut, "chain_id long, start int, words array<long>")


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "end", "other_start", "other_end", "n_equal"]
    for batch in batches:
        found, chain = [], []
        for i, (x, y, start, words, other_start, other_words) in enumerate(zip(*(batch.column(name) for name in ("places", "other_places", "start", "words", "other_start", "other_words")), strict=True)):
            start, other_start = start.as_py(), other_start.as_py()
            for left, right, other_left, other_right, equal in align(np.asarray(words.values), np.asarray(other_words.values), np.asarray(x.values) - start, np.asarray(y.values) - other_start):
                if equal >= LEAST_WORDS:
                    found.append((left + start, right + start, other_left + other_start, other_right + other_start, equal))
                    chain.append(i)
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(5)]
        ids = [batch.column(name).take(pa.array(chain, pa.int64())) for name in ("doc_id", "other_id")]
        yield pa.RecordBatch.from_arrays([*ids, *columns], names=["doc_id", "other_id", *names])


def _first_places(placed: DataFrame) -> DataFrame:
    """For each key that several documents hold, the first of them and its first place there."""
    shared = placed.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_id")).where("first.doc_id != last_id")
    return shared.select("key", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"))


def _shared_seeds(placed: DataFrame) -> DataFrame:
    """The seeds that several documents hold, each with its first holder. Seeds are dealt out by key once, for both grouping and joining."""
    dealt = placed.repartition("key")
    return dealt.join(_first_places(dealt), "key").select("doc_id", "other_id", "at", "other_at")


def _open_pairs(common: DataFrame) -> DataFrame:
    """For each document the neighbouring seeds (left, right) between which a first holder may lack part of a passage.

    Seeds that follow one another in the same first holder form a stretch. If
    it holds LEAST_WORDS words, that document is matched there anyway. Pairs
    in shorter stretches and across their borders are open. Any passage holds
    two seeds at least, and all documents that hold it see the same pairs.
    """
    in_order = Window.partitionBy("doc_id").orderBy("at")
    step = F.col("at") - F.col("left")
    placed = common.withColumn("shift", F.col("at") - F.col("other_at")).select("*", *(F.lag(name).over(in_order).alias(new) for name, new in (("at", "left"), ("other_id", "left_id"), ("shift", "left_shift"))))
    joined = placed.withColumn("follows", F.coalesce((F.col("left_id") == F.col("other_id")) & (F.col("left_shift") == F.col("shift")) & (step <= WINDOW), F.lit(False)))
    stretches = joined.withColumn("stretch", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(in_order))
    words = F.sum(F.when(F.col("follows"), F.least(step, F.lit(SEED))).otherwise(SEED)).over(Window.partitionBy("doc_id", "stretch"))
    short = (F.col("words") < LEAST_WORDS) & (F.col("other_id") != F.col("doc_id"))
    opened = stretches.withColumn("words", words).where((step <= LEAST_WORDS - SEED) & (~F.col("follows") | short))
    return opened.groupBy("doc_id").agg(F.collect_list("left").alias("left"), F.collect_list("at").alias("right"))


def _long_matches(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Matches along the runs of LEAST_WORDS words that an earlier document holds too, close enough to be chained.

    common: the seeds that documents share, with their first holders.
    """
    pairs = stored(_open_pairs(common))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(word_hashes, np.uint64)
        for batch in batches:
            for group in text_groups(batch):
                found = [long_runs(words, np.asarray(left.values), np.asarray(right.values)) for words, left, right in zip(_word_hashes(table, group.column("text").to_pylist()), group.column("left"), group.column("right"), strict=True)]
                owners = np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found])
                yield pa.RecordBatch.from_arrays([group.column("doc_id").take(pa.array(owners)), *(pa.array(np.concatenate(column)) for column in zip(*found, strict=True))], names=["doc_id", "key", "at"])
        release_tables()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    joined = join_stored(documents.select("doc_id", "text").where("text is not null"), pairs, "doc_id", row_bytes=ROW_BYTES + 8 * F.size("left"))
    runs = stored(joined.select("doc_id", "text", "left", "right").mapInArrow(cut, f"doc_id {id_type}, key long, at int"))
    matches = join_stored(runs, stored(_first_places(runs)), "key").where("doc_id != other_id")

    in_order = Window.partitionBy("doc_id").orderBy("at")
    follows = lambda neighbour, step: F.coalesce((neighbour("other_id").over(in_order) == F.col("other_id")) & (neighbour("at").over(in_order) == F.col("at") + step) & (neighbour("other_at").over(in_order) == F.col("other_at") + step), F.lit(False))
    first, last = ~follows(F.lag, -1), ~follows(F.lead, 1)
    # Of neighbouring runs the ends and every WINDOW-th one mark the passage.
    end = LEAST_WORDS - SEED
    marks = F.array(F.when(first | (F.col("at") % WINDOW == 0), F.lit(0)), F.when(last, F.lit(end // 2)), F.when(last, F.lit(end)))
    marked = matches.withColumn("marks", marks).withColumn("step", F.explode("marks")).where("step is not null")
    return marked.select("doc_id", "other_id", (F.col("at") + F.col("step")).alias("at"), (F.col("other_at") + F.col("step")).alias("other_at"))


def surroundings(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each seed the AROUND words before it, nearest first, and those after it, as short hashes; zero beyond the text."""
    ends, steps = np.zeros(AROUND, dtype=np.uint16), np.arange(AROUND)
    padded = np.concatenate([ends, (words >> np.uint64(49)).astype(np.uint16) + np.uint16(1), ends])
    start = places[:, None] + AROUND
    return np.concatenate([padded[start - 1 - steps], padded[start + SEED + steps]], axis=1)


def most_equal(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The most words that each row of `here` can have in common with that of `there`, in the same order. Zeros equal nothing.

    This is the length of the longest common subsequence, with one bit for each word of `here`.
    """
    there = np.where(there == 0, np.uint16(0xFFFF), there)
    equal = np.zeros((len(here), 64), dtype=bool)
    free = np.full(len(here), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    for k in range(there.shape[1]):
        np.equal(here, there[:, k : k + 1], out=equal[:, : here.shape[1]])
        met = free & np.packbits(equal, axis=1, bitorder="little").view("<u8")[:, 0]
        free = (free + met) | (free - met)
    return np.bitwise_count(~free).astype(np.int64)


def runs_beyond(around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, key and preceding word of each run of BEYOND words that may follow a differing word on either side of a seed.

    around: rows of `surroundings`. Words are taken outwards from the seed.
    """
    sides = around.reshape(-1, 2, AROUND).astype(np.uint64)
    count = AROUND - BEYOND
    keys = np.zeros((len(sides), 2, count), dtype=np.uint64) + np.arange(1, 3, dtype=np.uint64)[:, None]
    for k in range(1, BEYOND + 1):
        keys = (keys ^ sides[:, :, k : k + count]) * _MIX[k]
        keys ^= keys >> np.uint64(29)
    inside = sides[:, :, BEYOND:] != 0
    return np.nonzero(inside)[0], keys[inside].view(np.int64), sides[:, :, :count][inside].astype(np.int32)


def _arounds(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, 2 * AROUND)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys, before = runs_beyond(_arounds(batch.column("around")))
        yield pa.RecordBatch.from_arrays([batch.column("place_id").take(pa.array(rows)), pa.array(keys ^ np.asarray(batch.column("seed"))[rows]), pa.array(before)], names=["place_id", "run", "before"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of places whose words around the seed can make a passage."""
    for batch in batches:
        here, there = (_arounds(batch.column(name)).reshape(-1, 2, AROUND) for name in ("around", "other_around"))
        equal = SEED + most_equal(here[:, 0], there[:, 0]) + most_equal(here[:, 1], there[:, 1])
        yield batch.select(["place_id", "other_place_id"]).filter(pa.array(equal >= LEAST_WORDS))


def _places_to_compare(places: DataFrame) -> DataFrame:
    """Pairs (place_id, other_place_id) of one seed's surroundings that share a run which follows different words; the first is open.

    places: place_id, seed, around, open. Any passage with changed words has
    such a run, and those without are met by their long runs. Within a line
    that many texts hold, all have the same word before a run: it gives no pairs.
    """
    runs = stored(places.select("place_id", "seed", "around").mapInArrow(_runs, "place_id long, run long, before int"))
    parting = stored(runs.groupBy("run").agg(F.min("before").alias("least"), F.max("before").alias("most")).where("least < most").select("run"))
    runs = stored(join_stored(runs, parting, "run").distinct())
    before = runs.select("run", "before").distinct()
    links = stored(before.join(before.withColumnRenamed("before", "other_before"), "run").where("before != other_before"))
    wanted = join_stored(join_stored(runs, stored(places.where("open").select("place_id")), "place_id"), links, ["run", "before"])
    return wanted.select("place_id", "run", "other_before").join(runs.toDF("run", "other_place_id", "other_before"), ["run", "other_before"]).select("place_id", "other_place_id").distinct()


def _alike_places(places: DataFrame) -> DataFrame:
    """Pairs (place_id, other_place_id) of one seed's surroundings that can make a passage with changed words; the first is open."""
    around, size = places.select("place_id", "around"), F.lit(ROW_BYTES + 4 * AROUND)
    sides = join_stored(join_stored(_places_to_compare(places), around, "place_id", row_bytes=size), around.toDF("other_place_id", "other_around"), "other_place_id", row_bytes=size)
    return sides.mapInArrow(_alike, "place_id long, other_place_id long")


def whole_runs(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and key of every run of LEAST_WORDS words that holds the seed. around: rows of `surroundings`."""
    more = LEAST_WORDS - SEED
    sides = around.reshape(-1, 2, AROUND)[:, :, :more]
    sums = np.zeros((len(sides), 2, more + 1), dtype=np.uint64)
    np.cumsum(sides * np.stack([_LONG_MIX[:more], _LONG_MIX[:more] * _MIX[0]]), axis=2, out=sums[:, :, 1:])
    inside = np.concatenate([np.ones((len(sides), 2, 1), dtype=bool), sides != 0], axis=2)
    whole = inside[:, 0] & inside[:, 1, ::-1]
    return np.nonzero(whole)[0], (sums[:, 0] + sums[:, 1, ::-1] + np.arange(more + 1, dtype=np.uint64) * _MIX[1])[whole].view(np.int64)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = whole_runs(_arounds(batch.column("around")))
        yield pa.RecordBatch.from_arrays([batch.column("place_id").take(pa.array(rows)), pa.array(keys ^ np.asarray(batch.column("seed"))[rows])], names=["place_id", "run"])


def _first_equal_places(places: DataFrame) -> DataFrame:
    """Pairs (place_id, other_place_id) of each place and the first that shares a run of LEAST_WORDS words around the seed.

    In text that repeats itself not all of these runs are met before.
    """
    runs = places.select("place_id", "seed", "around").mapInArrow(_whole, "place_id long, run long")
    held = join_stored(runs, places.select("place_id", "holder"), "place_id")
    first = F.min(F.struct("holder", "place_id")).over(Window.partitionBy("run"))
    return held.select("place_id", first["place_id"].alias("other_place_id")).where("place_id != other_place_id").distinct()


def _further_matches(documents: DataFrame, common: DataFrame, found: DataFrame) -> DataFrame:
    """Matches of the seeds outside the passages found with all earlier documents that can share a passage around them.

    common: the seeds that documents share, with their first holders, whose
    place tells seeds apart. Holders with the same words around a seed are
    one place, compared once and named by the first of them.
    """
    spans = stored(found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    inside = F.exists("spans", lambda span: (span["start"] <= F.col("at")) & (span["end"] >= F.col("at") + SEED))
    is_open = (F.col("doc_id") != F.col("other_id")) & ~F.coalesce(inside, F.lit(False))
    seen = stored(join_stored(common, spans, "doc_id", "left", row_bytes=ROW_BYTES + 24 * F.size("spans")).select(*common.columns, is_open.alias("open")))
    seed = ["other_id", "other_at"]
    wanted = stored(seen.groupBy(*seed).agg(F.bool_or("open").alias("open"), F.count("*").alias("holders")).where("open and holders > 2").select(*seed))
    held = stored(join_stored(seen, wanted, seed).groupBy("doc_id").agg(F.collect_list(F.struct("at", *seed, "open")).alias("held")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(word_hashes, np.uint64)
        for group in (group for batch in batches for group in text_groups(batch)):
            lists = group.column("held")
            rows, owners = lists.flatten(), pc.list_parent_indices(lists)
            places = np.split(np.asarray(rows.field("at")), np.cumsum(pc.list_value_length(lists))[:-1])
            around = [row.tobytes() for words, at in zip(_word_hashes(table, group.column("text").to_pylist()), places, strict=True) for row in surroundings(words, at)]
            yield pa.RecordBatch.from_arrays([group.column("doc_id").take(owners), *(rows.field(name) for name in ("at", *seed, "open")), pa.array(around, pa.binary())], names=["doc_id", "at", *seed, "open", "around"])
        release_tables()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    joined = join_stored(documents.select("doc_id", "text").where("text is not null"), held, "doc_id", row_bytes=ROW_BYTES + 32 * F.size("held"))
    around = joined.select("doc_id", "text", "held").mapInArrow(cut, f"doc_id {id_type}, at int, other_id {id_type}, other_at int, open boolean, around binary")
    around = stored(around.withColumn("seed", F.xxhash64(*seed)).withColumn("place_id", F.xxhash64(*seed, "around")))
    places = stored(around.groupBy("place_id").agg(F.first("seed").alias("seed"), F.first("around").alias("around"), F.bool_or("open").alias("open"), F.min(F.struct("doc_id", "at")).alias("holder")))
    holders = places.select(F.col("place_id").alias("other_place_id"), "holder")
    alike = _alike_places(places).unionByName(_first_equal_places(places)).distinct()
    pairs = around.where("open").join(alike.join(holders, "other_place_id"), "place_id").where("holder.doc_id < doc_id and holder.doc_id != other_id")
    return pairs.select("doc_id", F.col("holder.doc_id").alias("other_id"), "at", F.col("holder.at").alias("other_at")).distinct()


def _passages_along(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """The passages along the matches (doc_id, other_id, at, other_at) of two documents."""
    ordered = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "at", "other_at")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    chained = stored(ordered.mapInArrow(_chained, f"doc_id {id_type}, other_id {id_type}, places array<int>, other_places array<int>"))
    long_enough = F.element_at("places", -1) - F.element_at("places", 1) + SEED + 2 * WINDOW >= LEAST_WORDS
    chained = stored(chained.where(long_enough).withColumn("chain_id", F.monotonically_increasing_id()))

    here = _sides(documents, chained, "doc_id", "places").dropDuplicates(["chain_id"])
    there = _sides(documents, chained, "other_id", "other_places").dropDuplicates(["chain_id"]).withColumnsRenamed({"start": "other_start", "words": "other_words"})
    columns = f"doc_id {id_type}, other_id {id_type}, start long, end long, other_start long, other_end long, n_equal long"
    passages = chained.join(here, "chain_id").join(there, "chain_id").mapInArrow(_aligned, columns)
    longer = F.greatest(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start"))
    return passages.where((F.col("n_equal") >= LEAST_WORDS) & (F.col("n_equal") >= LEAST_SHARE * longer))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of a document that an earlier one holds too: places by word number, ends exclusive, and equal words.

    A document whose words all equal those of another is reported as one
    passage of the smallest such doc_id. Words are compared with A-Z lower-cased.
    Passages under 40 equal words are left out, so are null and empty texts.
    doc_id must tell documents apart; repeats of a row count as one document.
    """
    opened: list[TokenTable] = []

    def measure(texts: list[str]) -> list[list]:
        opened[:] = opened or [TokenTable(word_hashes, np.uint64)]
        hashed = _word_hashes(opened[0], texts)
        found = [seeds(words) for words in hashed]
        ids = [int.from_bytes(xxhash.xxh64_digest(words.tobytes()), "big", signed=True) for words in hashed]
        return [[len(words) for words in hashed], ids, [keys for keys, _ in found], [places for _, places in found]]

    sampled = stored(per_document(documents, "n_words long, text_id long, keys array<long>, places array<int>", measure).where(f"doc_id is not null and n_words >= {LEAST_WORDS}"))
    firsts = stored(sampled.groupBy("text_id").agg(F.min("doc_id").alias("other_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    known = join_stored(sampled, firsts, "text_id", "left")
    zero = F.lit(0).cast("long")
    whole = known.where("doc_id != other_id").select("doc_id", "other_id", zero.alias("start"), F.col("n_words").alias("end"), zero.alias("other_start"), F.col("n_words").alias("other_end"), F.col("n_words").alias("n_equal")).distinct()

    placed = known.where("other_id is null or doc_id = other_id").select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("seed")).select("doc_id", F.col("seed.keys").alias("key"), F.col("seed.places").alias("at"))
    common = stored(_shared_seeds(placed))
    matches = common.where("doc_id != other_id").unionByName(_long_matches(documents, common)).distinct()
    found = stored(_passages_along(documents, matches))
    return whole.unionByName(found).unionByName(_passages_along(documents, _further_matches(documents, common, found)))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the spans (start, end) and the white space after them."""
    starts = [match.start() for match in re.finditer(r"[^ \t\n\v\f\r]+", text)] + [len(text)]
    kept, reached = [], 0
    for start, end in sorted(spans):
        kept.append(text[reached : max(reached, starts[start])])
        reached = max(reached, starts[end])
    return "".join([*kept, text[reached:]])


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The same rows and columns with every listed passage cut out of its document's text."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if text is None or found is None else cut_words(text, [(s["start"], s["end"]) for s in found]) for text, found in zip(texts, spans, strict=True)], dtype=object)

    spans = stored(passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("cut_spans")))
    return documents.join(spans, "doc_id", "left").withColumn("text", cut("text", "cut_spans")).select(*documents.columns)
