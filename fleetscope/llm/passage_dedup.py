"""Removing passages that an earlier document already has, found through fixed-block anchors.

Non-overlapping blocks of 25 words are the index, and every rolling window of 25 words probes
it.  A repeat of 50 words always holds a whole block of either document, so no repeat is missed.
Around each hit the 50-word windows are compared in full, and neighbours join to the longest
exact repeat.

Documents are dealt into chunks of bounded size.  A chunk asks about all its hashes at once:
they travel as packed arrays, one for each part of the hash range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.hashing import window_hashes, window_rows, word_hashes
from fleetscope.llm.tables import read

WINDOW_WORDS = 50
CHUNK_BYTES = 8 << 20
_LAST_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)

PROBES = "part int, chunk int, probes binary, blocks binary"
FOUND = "chunk int, part int, hits binary"
WINDOWS = "part int, chunk int, hashes binary, owners binary"
OWNERS = "chunk int, hashes binary, owners binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=kind) for value in column.to_pylist()]


def _together(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype=kind)


def _by_part(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of the hash range that occurs, and where its hashes are."""
    part = ((hashes & _LOW) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for number in range(parts):
        if cuts[number] < cuts[number + 1]:
            yield number, order[cuts[number]:cuts[number + 1]]


def _ids(chunk: pa.Table) -> np.ndarray:
    """Ids of the rows; a null id counts as later than any other."""
    return chunk["doc_id"].combine_chunks().fill_null(_LAST_ID).to_numpy()


def _ask_blocks(parts: int, block: int) -> Callable[[pa.Table], pa.Table]:
    def ask(chunk: pa.Table) -> pa.Table:
        probes, blocks = [], []
        for _, _, words, bounds in word_hashes(chunk["text"]):
            inside = window_rows(bounds, block)
            windows = window_hashes(words, block)
            from_start = np.arange(len(windows)) - np.repeat(bounds[:-1], np.diff(bounds))[:len(windows)]
            probes.append(windows[inside])
            blocks.append(windows[inside & (from_start % block == 0)])
        values, counts = np.unique(_together(probes, np.uint64), return_counts=True)
        # whether a hash occurs more than once is all that matters, so two copies tell enough
        values = np.repeat(values, np.minimum(counts, 2))
        found = np.unique(_together(blocks, np.uint64))
        indexed = dict(_by_part(found, parts))
        high = lambda hashes: (hashes >> np.uint64(32)).astype(np.uint32).tobytes()
        number = chunk["chunk"][0].as_py()
        return _table(PROBES, [(part, number, high(values[at]), high(found[indexed.get(part, slice(0))]))
                               for part, at in _by_part(values, parts)])
    return ask


def _find_blocks(asked: pa.Table) -> pa.Table:
    """The probes of each chunk that hit a block which occurs elsewhere too."""
    probes = _arrays(asked["probes"], np.uint32)
    values, counts = np.unique(_together(probes, np.uint32), return_counts=True)
    repeated = np.intersect1d(values[counts > 1], _together(_arrays(asked["blocks"], np.uint32), np.uint32))
    rows = [(chunk, part, np.intersect1d(own, repeated).tobytes())
            for chunk, part, own in zip(asked["chunk"].to_pylist(), asked["part"].to_pylist(), probes)]
    return _table(FOUND, [row for row in rows if row[2]])


def _is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array `wanted`."""
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash with its smallest owner."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first], owners[first]


def _extend_hits(parts: int, block: int, window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extend(chunk: pa.Table, found: pa.Table) -> pa.Table:
        if not chunk.num_rows or not found.num_rows:
            return _table(WINDOWS, [])
        hits = np.sort(np.concatenate([(np.uint64(part) << np.uint64(32)) | values.astype(np.uint64) for part, values in
                                       zip(found["part"].to_pylist(), _arrays(found["hits"], np.uint32))]))
        ids, hashes, owners = _ids(chunk), [], []
        for first, _, words, bounds in word_hashes(chunk["text"]):
            small = window_hashes(words, block)
            key = (((small & _LOW) % np.uint64(parts)) << np.uint64(32)) | (small >> np.uint64(32))
            upto = np.concatenate([[0], np.cumsum(_is_in(key, hits) & window_rows(bounds, block))])
            whole = window_hashes(words, window)
            start = np.arange(len(whole))
            near = np.flatnonzero(window_rows(bounds, window) & (upto[start + window - block + 1] > upto[start]))
            hashes.append(whole[near])
            owners.append(ids[first + np.searchsorted(bounds, near, side="right") - 1])
        hashes, owners = _first_owners(np.concatenate(hashes), np.concatenate(owners))
        number = chunk["chunk"][0].as_py()
        return _table(WINDOWS, [(part, number, hashes[at].tobytes(), owners[at].tobytes()) for part, at in _by_part(hashes, parts)])
    return extend


def _find_owners(asked: pa.Table) -> pa.Table:
    """For each chunk, the windows that a document outside it had first."""
    hashes, owners = _arrays(asked["hashes"], np.uint64), _arrays(asked["owners"], np.int64)
    values, first = _first_owners(np.concatenate(hashes), np.concatenate(owners))
    rows = []
    for chunk, own, owner in zip(asked["chunk"].to_pylist(), hashes, owners):
        earlier = first[np.searchsorted(values, own)]
        lost = earlier < owner
        if lost.any():
            rows.append((chunk, own[lost].tobytes(), earlier[lost].tobytes()))
    return _table(OWNERS, rows)


def _remove(window: int, with_text: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(chunk: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = _ids(chunk), chunk["text"]
        hashed = []
        for first, last, words, bounds in word_hashes(texts):
            whole = window_hashes(words, window)
            at = np.flatnonzero(window_rows(bounds, window))
            hashed.append((first, last, bounds, at, whole[at], ids[first + np.searchsorted(bounds, at, side="right") - 1]))
        values, owners = _first_owners(
            _together([h[4] for h in hashed] + _arrays(found["hashes"], np.uint64), np.uint64),
            _together([h[5] for h in hashed] + _arrays(found["owners"], np.int64), np.int64))
        rows = []
        for first, last, bounds, at, hashes, own in hashed:
            starts = at[owners[np.searchsorted(values, hashes)] < own] if len(at) else at
            edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + window, -1)
            kept = np.cumsum(edges)[:-1] == 0
            for row in range(first, last):
                words = (texts[row].as_py() or "").encode().split()
                keep = kept[bounds[row - first]:bounds[row - first + 1]]
                text = b" ".join(compress(words, keep.tolist()))
                rows.append((chunk["doc_id"][row].as_py(), len(words), int(len(words) - keep.sum()),
                             hashlib.sha256(text).hexdigest(), text.decode() if with_text else None))
        return _table(RESULT, rows)
    return remove


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Every document without the passages of `window` words that one with a smaller id has.

    Returns `doc_id`, `n_words`, `n_removed`, `kept_sha256` and, if asked for, the `kept` words
    joined by blanks.  Passages are judged on the input, not on what other removals leave.
    Null and empty texts have no words.  Rows with equal ids do not take from each other; rows
    without an id yield to all others.  An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // CHUNK_BYTES + 1
    block = window // 2
    chunk = F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts)).cast("int")
    texts = docs.select(chunk.alias("chunk"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).groupBy("chunk")
    found = (texts.applyInArrow(_ask_blocks(parts, block), PROBES)
             .groupBy("part").applyInArrow(_find_blocks, FOUND))
    owned = (texts.cogroup(found.groupBy("chunk")).applyInArrow(_extend_hits(parts, block, window), WINDOWS)
             .groupBy("part").applyInArrow(_find_owners, OWNERS))
    return texts.cogroup(owned.groupBy("chunk")).applyInArrow(_remove(window, with_text), RESULT)


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return remove_repeated_passages(read(spark, folder, "documents"), with_text=False).drop("kept")
