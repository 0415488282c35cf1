"""Judge page addresses by lists of site and path prefixes kept as sorted digest arrays.

A list is stored as three small files: sorted 64-bit xxhash keys, the ends of
the full strings, and the strings. Spark ships the files to the executors
once, every Python worker memory-maps them, so a list of many millions of
entries costs each machine one copy in the page cache. Batches of addresses
are probed by vectorised binary search; a key that matches counts only if its
stored string is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Site and path prefix, and what it says about addresses below it. The longest that fits decides.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Names of sites known for spam, gambling, advertising or adult pages, under any of the listed domains.
UNWANTED_SITES = tuple(
    f"{name}.example.{domain}" for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm") for domain in ("com", "net", "org")
)


class DigestList(NamedTuple):
    """Names of the files of a list, and the distinct lengths of its path prefixes."""

    name: str
    path_lengths: tuple[int, ...]


def _digests(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s) for s in strings), dtype=np.uint64)


def ship_list(spark: SparkSession, entries: Iterable[str]) -> DigestList:
    """Store a list of `host` or `host/path-prefix` strings as sorted arrays and send them to all executors."""
    strings = np.array(sorted(set(entries)), dtype=object)
    keys = _digests(strings)
    order = np.argsort(keys, kind="stable")
    raw = [s.encode() for s in strings[order]]
    name = f"urls-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-lists-")
    for part, values in (("keys", keys[order]), ("ends", np.cumsum([0, *map(len, raw)], dtype=np.int64)), ("strings", np.frombuffer(b"".join(raw) or b"\0", dtype=np.uint8))):
        np.save(path := os.path.join(folder, f"{name}-{part}.npy"), values)
        spark.sparkContext.addFile(path)
    return DigestList(name, tuple(sorted({len(s) - len(s.partition("/")[0]) for s in strings})))


@lru_cache(maxsize=8)
def _mapped(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, ends, strings = (np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("keys", "ends", "strings"))
    return keys, ends, strings


def _contained(name: str, candidates: list[str]) -> np.ndarray:
    """Which candidates the list holds."""
    keys, ends, strings = _mapped(name)
    probes = _digests(candidates)
    at, last = np.searchsorted(keys, probes), np.searchsorted(keys, probes, side="right")
    found = np.zeros(len(candidates), dtype=bool)
    for i in np.flatnonzero(last > at):
        found[i] = any(strings[ends[k] : ends[k + 1]].tobytes() == candidates[i].encode() for k in range(at[i], last[i]))
    return found


def longest_entries(sites: DigestList, hosts: list[str], paths: list[str]) -> list[str | None]:
    """For each address the longest entry whose site is its host or a parent of it and whose path it starts with."""
    owners, candidates = [], []
    for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        suffix = host
        while suffix:
            for length in sites.path_lengths:
                if length <= len(path):
                    owners.append(i)
                    candidates.append(suffix + path[:length])
            suffix = suffix.partition(".")[2]
    best: list[str | None] = [None] * len(hosts)
    for k in np.flatnonzero(_contained(sites.name, candidates)):
        if len(candidates[k]) > len(best[owners[k]] or ""):
            best[owners[k]] = candidates[k]
    return best


def judge_pages(pages: DataFrame, rules: dict[str, str], unwanted: Iterable[str]) -> DataFrame:
    """Per page: host, path, the deciding rule (or null) and the verdict, `allow` or `block`.

    Where no rule fits, addresses on an unwanted site or below it are blocked
    and all others allowed. A null address, or one without `://`, has an empty
    host and path and is allowed. Of entries of equal length the one with the
    longer site wins. Repeated rows are judged each for itself.
    """
    spark = pages.sparkSession
    ruled, blocked = ship_list(spark, rules), ship_list(spark, unwanted)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    parts = pages.select("page_id", F.translate(part("(?s)^.*?://([^/?#]*)"), upper, lower).alias("host"), part("(?s)^.*?://[^/?#]*([^?#]*)").alias("path"))
    schema = StructType([*parts.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            fitting, unwanted_site = longest_entries(ruled, hosts, paths), longest_entries(blocked, hosts, paths)
            verdicts = [rules[rule] if rule else "block" if site else "allow" for rule, site in zip(fitting, unwanted_site, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fitting, pa.string()), pa.array(verdicts, pa.string())], names=schema.names)

    return parts.mapInArrow(judge, schema)
