"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most three bits differ
in at most one bit in one of their 32-bit halves. Each half is therefore indexed
as it is and once for each bit left out (33 keys), so linked fingerprints meet under an
equal key. Only fingerprints under one key are compared, and only links that hold a
group together are passed on, so a group of many near copies costs no list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from cardledger.llm.components import connected_components
from cardledger.llm.working import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_CHUNK = 1 << 16
_KEYS = 33  # of each half: 32 with one bit left out, then the whole half


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
        n = len(words) - SHINGLE_WORDS + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _variants(fingerprints: DataFrame) -> DataFrame:
    """33 rows for each half of a fingerprint: the slot and the bits that remain, as one integer key."""
    slots = fingerprints.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(2 * _KEYS - 1))))
    half = F.expr(f"if(slot < {_KEYS}, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))")
    left_out = F.expr(f"if(slot % {_KEYS} = {_KEYS - 1}, 0L, shiftleft(1L, slot % {_KEYS}))")
    key = F.expr("shiftleft(cast(slot as bigint), 32)").bitwiseOR(half.bitwiseAND(F.bitwise_not(left_out)))
    return slots.select(key.alias("key"), "fingerprint", "first_id")


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join whatever is linked among `prints`; fewer of them than prints."""
    group, found = np.arange(len(prints)), []
    for i in range(len(prints) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= max_bits)
        near = near[group[near] != group[i]]
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            found += [(ids[i], ids[j]) for j in near[first]]
            group[np.isin(group, groups)] = group[i]
    return found


def _links_under_keys(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links among the rows of each key; the keys are sorted and complete."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    # Where all rows agree in the bit left out, the key of the whole half has the same rows.
    slot = keys[starts] >> 32
    bit = (slot // _KEYS * 32 + slot % _KEYS).astype(np.uint64)
    whole = slot % _KEYS == _KEYS - 1
    values = (prints >> np.repeat(bit, sizes)) & np.uint64(1)
    ones = np.add.reduceat(values.astype(np.int64), starts) if len(starts) else sizes
    open_ = (sizes > 1) & (whole | ((ones > 0) & (ones < sizes)))
    two = starts[open_ & (sizes == 2)]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
    more = [link for s, n in zip(starts[open_ & (sizes > 2)], sizes[open_ & (sizes > 2)])
            for link in _spanning_links(prints[s:s + n], ids[s:s + n], max_bits)]
    rest = np.array(more, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(np.r_[ids[two], rest[:, 0]], pa.int64()),
                                       pa.array(np.r_[ids[two + 1], rest[:, 1]], pa.int64())], ["a", "b"])


def _verified_links(max_bits: int):
    """Rows come sorted by key. The last key of a batch may go on in the next one, so it waits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.asarray(batch.column(0)), np.asarray(batch.column(1)).view(np.uint64), np.asarray(batch.column(2))]
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if cut or (held and held[-1][0][0] != rows[0][0]):
                done = [np.concatenate(x) for x in zip(*held, [r[:cut] for r in rows])]
                yield _links_under_keys(*done, max_bits)
                held = []
            held.append([r[cut:] for r in rows])
        if held:
            yield _links_under_keys(*(np.concatenate(x) for x in zip(*held)), max_bits)
    return run


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per
    document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that can be reached over links of at most `max_bits` (0 to 3) differing bits. A
    document without links is its own group. NULL and empty texts have fingerprint zero
    and link like others. A document without an id gets the group of its fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds links of at most three bits")
    prints = stored(docs.select("doc_id", _fingerprints("text").alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = (_variants(distinct.where("first_id is not null")).repartition("key").sortWithinPartitions("key")
             .mapInArrow(_verified_links(max_bits), "a long, b long"))
    groups = connected_components(links)
    classes = stored(distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """`docs` without near duplicates: of each group, the document with the smallest id stays.

    Rows with the same id are the same document, and stay or go together. Rows without an id stay.
    """
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
