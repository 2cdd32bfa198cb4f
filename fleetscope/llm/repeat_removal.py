"""Removing every byte string of 200 bytes that occurs more than once in a corpus.

Each suffix of a text is named by its anchor, the least hash among the short byte strings within
its first 200 bytes.  Equal strings have equal anchors, and neighbouring suffixes mostly share
theirs, so a run of suffixes travels as one entry.

1. Anchors are looked up over the whole corpus.  Where all runs of an anchor are the same text, all
   their suffixes repeat.  Where an anchor occurs once, none does.
2. For anchors with different runs, the suffixes are put in the order of a fingerprint of their
   first 200 bytes.  Neighbours with a common prefix of that length are an interval of repeats.

Documents are dealt into chunks of bounded size, and every lookup into parts of the hash range,
as packed arrays.  A chunk tells of an anchor or a suffix twice at most, so frequent ones stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.hashing import byte_values, slices, span_hashes, text_bytes, window_hashes, window_rows
from fleetscope.llm.tables import read, saved

REPEAT_BYTES = 200
CHUNK_BYTES = 8 << 20

ASKED = "part int, chunk int, hashes binary, runs binary"
ANSWERS = "chunk int, kind string, hashes binary"
RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
          "spans array<struct<start long, end long>>, kept binary")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Suffixes(NamedTuple):
    """The suffixes of a range of rows that are long enough to repeat."""
    first: int                # first row of the range
    data: np.ndarray          # its bytes
    bounds: np.ndarray        # where each row starts, and the end
    starts: np.ndarray        # where each suffix starts
    runs: np.ndarray          # the first suffix of each run with one anchor, and the end
    anchors: np.ndarray       # the anchor of each run
    looped: np.ndarray        # anchors that come again so soon that a run can repeat within itself

    def whose(self, chosen: np.ndarray) -> np.ndarray:
        """Which suffixes belong to the chosen runs."""
        return np.repeat(chosen, np.diff(self.runs))


def _sliding(best: np.ufunc, values: np.ndarray, width: int, filler: int) -> np.ndarray:
    """The best value of every `width` neighbours, from running bests of whole blocks."""
    blocks = np.full(-(-len(values) // width) * width, filler, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def suffixes(texts: pa.Array, length: int) -> Iterator[Suffixes]:
    data, offsets = text_bytes(texts)
    short = max(1, length // 3)
    width = length - short + 1
    nothing = np.zeros(0, dtype=np.uint64)
    for first, last in slices(offsets):
        part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts = np.flatnonzero(window_rows(bounds, length))
        if not len(starts):
            yield Suffixes(first, part, bounds, starts, np.zeros(1, dtype=np.int64), nothing, nothing)
            continue
        hashes = window_hashes(byte_values(part), short)
        least = _sliding(np.minimum, hashes, width, np.iinfo(np.uint64).max)
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([edge, least, edge]), width, 0))
        order = np.lexsort((chosen, hashes[chosen]))
        place, value = chosen[order], hashes[chosen[order]]
        soon = (value[1:] == value[:-1]) & (np.diff(place) <= width)
        anchors = least[starts]
        runs = np.flatnonzero((np.diff(starts) > 1) | (anchors[1:] != anchors[:-1])) + 1
        runs = np.concatenate([[0], runs, [len(starts)]])
        yield Suffixes(first, part, bounds, starts, runs, anchors[runs[:-1]], np.unique(value[1:][soon]))


def _is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array `wanted`."""
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _common(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The distinct values that are in the sorted array `wanted`."""
    return np.unique(values[_is_in(values, wanted)])


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=np.uint64) for value in column.to_pylist()]


def _asked(parts: int, chunk: pa.Table, hashes: np.ndarray, runs: np.ndarray | None = None) -> pa.Table:
    """One row for each part of the hash range."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    pick = lambda values: [values[order[cuts[p]:cuts[p + 1]]].tobytes() for p in used]
    return pa.table({"part": pa.array(used, pa.int32()), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(used), pa.int32()),
                     "hashes": pa.array(pick(hashes), pa.binary()),
                     "runs": pa.array([None] * len(used) if runs is None else pick(runs), pa.binary())})


def _answers(rows: list[tuple[int, str, np.ndarray]]) -> pa.Table:
    rows = [row for row in rows if len(row[2])]
    return pa.table({"chunk": pa.array([r[0] for r in rows], pa.int32()), "kind": pa.array([r[1] for r in rows], pa.string()),
                     "hashes": pa.array([r[2].tobytes() for r in rows], pa.binary())})


def _answered(found: pa.Table, kind: str) -> np.ndarray:
    """The sorted hashes of one kind that a chunk was told."""
    return np.sort(_joined([values for values, its in zip(_arrays(found["hashes"]), found["kind"].to_pylist()) if its == kind]))


def _ask_anchors(parts: int, length: int) -> Callable[[pa.Table], pa.Table]:
    def ask(chunk: pa.Table) -> pa.Table:
        anchors, runs = [], []
        for s in suffixes(chunk["text"], length):
            if len(s.starts):
                anchors.append(s.anchors)
                runs.append(span_hashes(byte_values(s.data), s.starts[s.runs[:-1]], s.starts[s.runs[1:] - 1] + length))
        anchors, runs = _joined(anchors), _joined(runs)
        order = np.lexsort((runs, anchors))
        anchors, runs = anchors[order], runs[order]
        # the first and the last run of an anchor tell whether there are several, and different ones
        edge = np.ones(len(anchors) + 1, dtype=bool)
        edge[1:-1] = anchors[1:] != anchors[:-1]
        told = edge[:-1] | edge[1:]
        return _asked(parts, chunk, anchors[told], runs[told])
    return ask


def _find_anchors(asked: pa.Table) -> pa.Table:
    """Tells each chunk which of its anchors have several runs: equal ones, or different ones."""
    own = _arrays(asked["hashes"])
    anchors, runs = _joined(own), _joined(_arrays(asked["runs"]))
    order = np.lexsort((runs, anchors))
    anchors, runs = anchors[order], runs[order]
    again = anchors[1:] == anchors[:-1]
    different = np.unique(anchors[1:][again & (runs[1:] != runs[:-1])])
    equal = np.setdiff1d(anchors[1:][again], different)
    return _answers([(chunk, kind, _common(values, known)) for chunk, values in zip(asked["chunk"].to_pylist(), own)
                     for kind, known in (("equal", equal), ("different", different))])


def _ask_suffixes(parts: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(chunk: pa.Table, found: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _asked(parts, found, _joined([]))
        different, prints = _answered(found, "different"), []
        for s in suffixes(chunk["text"], length):
            open_ = s.starts[s.whose(_is_in(s.anchors, different) | _is_in(s.anchors, s.looped))]
            if len(open_):
                prints.append(span_hashes(byte_values(s.data), open_, open_ + length))
        values, counts = np.unique(_joined(prints), return_counts=True)
        return _asked(parts, chunk, np.repeat(values, np.minimum(counts, 2)))
    return ask


def _find_intervals(asked: pa.Table) -> pa.Table:
    """Tells each chunk which of its suffixes have a neighbour with the same prefix."""
    own = _arrays(asked["hashes"])
    ordered = np.sort(_joined(own))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return _answers([(chunk, "repeated", _common(values, repeated)) for chunk, values in zip(asked["chunk"].to_pylist(), own)])


def _remove(length: int, with_text: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(chunk: pa.Table, found: pa.Table) -> pa.Table:
        equal, different, repeated = (_answered(found, kind) for kind in ("equal", "different", "repeated"))
        sizes, removed, counts, digests, spans, kept = [], [], [], [], [], []
        for s in suffixes(chunk["text"], length):
            known = _is_in(s.anchors, equal)
            again = s.whose(known)
            rest = np.flatnonzero(s.whose(~known & (_is_in(s.anchors, different) | _is_in(s.anchors, s.looped))))
            if len(rest):
                again[rest] = _is_in(span_hashes(byte_values(s.data), s.starts[rest], s.starts[rest] + length), repeated)
            edges = np.zeros(len(s.data) + 1, dtype=np.int32)
            edges[s.starts[again]] += 1
            edges[s.starts[again] + length] -= 1
            covered = np.cumsum(edges)[:-1] > 0
            for start, end in zip(s.bounds[:-1], s.bounds[1:]):
                gone = covered[start:end]
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                left = s.data[start:end][~gone].tobytes()
                sizes.append(end - start)
                removed.append(int(gone.sum()))
                counts.append(len(turns))
                digests.append(hashlib.sha256(left).hexdigest())
                spans.append([{"start": a, "end": b} for a, b in turns.tolist()] if with_text else None)
                kept.append(left if with_text else None)
        return pa.table({"doc_id": chunk["doc_id"] if chunk.num_rows else pa.array([], pa.int64()),
                         "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(counts, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
                         "spans": pa.array(spans, _SPANS), "kept": pa.array(kept, pa.binary())})
    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = REPEAT_BYTES, with_text: bool = True) -> DataFrame:
    """Every document without the strings of `length` bytes that also start anywhere else.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans`, `kept_sha256` and, if asked for, the removed
    `spans` and the `kept` bytes (which can end inside a character).  All copies go, the first one too.
    Repeats may overlap, but never reach across documents; they are judged on the input.  Null texts
    are empty, texts shorter than `length` stay whole, rows that repeat an id are documents of their
    own, and an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text_col)), F.lit(parts)).cast("int")
    texts = docs.select(chunk.alias("chunk"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).groupBy("chunk")
    anchors = saved(texts.applyInArrow(_ask_anchors(parts, length), ASKED)
                    .groupBy("part").applyInArrow(_find_anchors, ANSWERS), "anchors")
    intervals = (texts.cogroup(anchors.where("kind = 'different'").groupBy("chunk")).applyInArrow(_ask_suffixes(parts, length), ASKED)
                 .groupBy("part").applyInArrow(_find_intervals, ANSWERS))
    return texts.cogroup(anchors.unionByName(intervals).groupBy("chunk")).applyInArrow(_remove(length, with_text), RESULT)


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated byte strings."""
    return remove_repeats(read(spark, folder, "documents"), with_text=False).drop("spans", "kept")
