"""Removing passages that an earlier document already holds.

A window is a fixed number of consecutive words.  Equal windows meet without
every window travelling alone: a window's minimiser is its word group with the
smallest hash, neighbouring windows mostly share it, and such a run is sent as
one packed string to the minimiser's bucket.  There the windows are cut out
again, sorted by hash, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tokens import slices
from caseflow.sinks.files import materialize

#: Words of the groups among which the minimiser is chosen.
GROUP_WORDS = 4
#: Bytes of text for each bucket, about, the shares in which it is compared, and the buckets of a task.
BUCKET_BYTES = 6_000_000
SHARES = 8
TASK_BUCKETS = 4
#: Bytes of text whose words are hashed at once.
HASHED_BYTES = 1_000_000
#: One document in so many is looked at to find very common minimisers.
HOT_SAMPLE = 64
#: The most minimisers treated as very common.
HOT_KEYS = 5_000

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 2 ** 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor``, from 1."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), factor, np.uint64)]))[:count]


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word raw[starts[i]:ends[i]]; one byte lies between two words."""
    out = np.empty(len(ends), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(raw), HASHED_BYTES)), len(ends)))
    for begin, stop in zip(cuts, cuts[1:]):
        first, start, end = starts[begin], starts[begin:stop], ends[begin:stop]
        place = np.arange(end[-1] + 1 - first) - np.repeat(start - first, end - start + 1)
        letters = raw[first:end[-1] + 1] + np.uint64(1)
        letters[end - first] = 0
        letters *= _powers(_FACTOR, int(place.max()) + 1)[place]
        out[begin:stop] = np.add.reduceat(letters, start - first)
    return _mix(out)


class Passages:
    """Texts joined in one buffer, with the hash of any run of words at hand."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero((raw == 32) | (raw == 10))
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        words = _word_hashes(raw, self.starts, self.ends) * _powers(_FACTOR, len(self.ends))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words)])
        self._inverse = _powers(_INVERSE, len(self.ends))
        #: Text each word belongs to, and the number of its first word.
        line = raw[self.ends] == 10
        self.text = np.cumsum(line) - line
        self.first = np.concatenate([[0], np.flatnonzero(line)[:-1] + 1]) if len(texts) else np.zeros(0, np.int64)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the runs from word first[i] to word last[i]."""
        return _mix((self._sums[last + 1] - self._sums[first]) * self._inverse[first])

    def windows(self, words: int) -> np.ndarray:
        """First words of all runs of ``words`` words within one text."""
        last = len(self.ends) - words + 1
        return np.flatnonzero(self.text[:max(last, 0)] == self.text[words - 1:])

    def part(self, first: int, last: int) -> bytes:
        return self.data[self.starts[first]:self.ends[last]]


def _minimisers(found: Passages, windows: np.ndarray, words: int) -> np.ndarray:
    group = min(GROUP_WORDS, words)
    start = np.arange(len(found.ends) - group + 1)
    least = found.hashes(start, start + group - 1)
    width, span = 1, words - group + 1
    while width < span:  # smallest of the next `width` groups, doubling
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    return least[windows]


def _keys(found: Passages, words: int, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, bucket key) of every window.

    Windows of very common minimisers are spread by their own hash.
    """
    windows = found.windows(words)
    if not len(windows):
        return windows, np.zeros(0, np.uint64)
    key = _minimisers(found, windows, words)
    if len(hot):
        common = np.isin(key, hot)
        at = windows[common]
        key[common] = _mix(key[common] + found.hashes(at, at + words - 1))
    return windows, key


def _texts(batch: pa.RecordBatch, text: str) -> list[bytes]:
    return [b" ".join((t or "").encode("utf-8", "surrogatepass").split()) for t in batch.column(text).to_pylist()]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _common_minimisers(docs: DataFrame, words: int) -> np.ndarray:
    """Minimisers held by many documents, from a sample; they steer only how work is spread."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 3_000_000)):
            found = Passages(_texts(batch, "text"))
            windows, key = _keys(found, words, np.zeros(0, np.uint64))
            key = key[_runs(key, found.text[windows])] if len(key) else key
            value, count = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(count)], names=["key", "n"])

    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(HOT_SAMPLE)) == 0)
    counts = sample.select("text").mapInArrow(collect, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counts.where("n >= 20").orderBy(F.desc("n"), "key").limit(HOT_KEYS).collect()
    return np.array([r.key for r in rows], np.int64).view(np.uint64)


def repeated_windows(docs: DataFrame, words: int) -> DataFrame:
    """(id, tag, first, last): runs of words of ``docs`` (id, tag, text) covered by
    windows that also start in a document with a smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    hot = _common_minimisers(docs, words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(3).compress
        for batch in (part for whole in batches for part in slices(whole, "text", 3_000_000)):
            found = Passages(_texts(batch, "text"))
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag"))
            windows, key = _keys(found, words, hot)
            if not len(windows):
                continue
            at = _runs(key, found.text[windows], windows - np.arange(len(windows)))
            last = np.append(at[1:], len(windows)) - 1
            first, last, key = windows[at], windows[last] + words - 1, key[at]
            text = found.text[first]
            # Runs that this batch holds more than once: only the one of the smallest id travels.
            whole = found.hashes(first, last)
            order = np.lexsort((ids[text], whole))
            heads = _runs(whole[order])
            leader = np.empty(len(order), np.int64)
            leader[order] = order[np.repeat(heads, np.diff(np.append(heads, len(order))))]
            follows = np.flatnonzero(leader != np.arange(len(order)))
            follows = follows[[found.part(first[i], last[i]) == found.part(first[j], last[j])
                               for i, j in zip(follows, leader[follows])]] if len(follows) else follows
            later = follows[ids[text[follows]] > ids[text[leader[follows]]]]
            travels = np.ones(len(order), bool)
            travels[later] = False
            number = first - found.first[text]
            out = []
            if len(later):
                out.append((int(ids[text[later[0]]]) % buckets, None, np.stack(
                    [ids[text[later]], tags[text[later]], number[later], number[later] + last[later] - first[later]])))
            some = np.flatnonzero(travels)
            bucket = (key[some] % np.uint64(buckets)).astype(np.int64)
            share = (key[some] // np.uint64(buckets) % np.uint64(SHARES)).astype(np.int64)
            order = np.lexsort((share, bucket))
            some, bucket, share = some[order], bucket[order], share[order]
            cuts = np.append(_runs(bucket), len(some))
            for start, stop in zip(cuts, cuts[1:]):
                own = some[start:stop]
                out.append((int(bucket[start]), b"\n".join([found.part(a, b) for a, b in zip(first[own], last[own])]),
                            np.stack([share[start:stop], ids[text[own]], tags[text[own]], number[own]])))
            for begin in range(0, len(out), 500):
                part = out[begin:begin + 500]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in part]), pa.array([s and compress(s) for _, s, _ in part], pa.binary()),
                     pa.array([compress(o.astype("<i8").tobytes()) for _, _, o in part], pa.binary())],
                    names=["bucket", "strings", "origins"])

    def compare(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        strings, origins, ready = [], [], []
        for text, origin in zip(table.column("strings").to_pylist(), table.column("origins").to_pylist()):
            numbers = np.frombuffer(expand(origin), "<i8").reshape(4, -1)
            if text is None:
                ready.append(numbers)
            else:
                strings += expand(text).split(b"\n")
                origins.append(numbers)
        share, ids, tags, number = np.concatenate([*origins, np.zeros((4, 0), np.int64)], axis=1)
        for own in (np.flatnonzero(share == n) for n in range(SHARES)):
            if len(own):
                found = Passages([strings[i] for i in own])
                for i in own:  # a share is compared once, then its strings may go
                    strings[i] = b""
                ready.append(_cuts(found, ids[own], tags[own], number[own], words))
        done = np.concatenate(ready, axis=1) if ready else np.zeros((4, 0), np.int64)
        return pa.table(list(done), names=["id", "tag", "first", "last"])

    sent = docs.mapInArrow(send, "bucket long, strings binary, origins binary")
    # As many tasks as the buckets need, however large the input is.
    sent = sent.repartition(int(1 + buckets // TASK_BUCKETS), "bucket")
    return sent.groupBy("bucket").applyInArrow(compare, "id long, tag long, first long, last long")


def _cuts(found: Passages, ids: np.ndarray, tags: np.ndarray, number: np.ndarray, words: int) -> np.ndarray:
    """Rows id, tag, first and last word of the runs of repeated windows in packed strings.

    ``number`` is the place of each string's first word in its document.
    """
    repeats = _later_windows(found, ids, words)
    if not len(repeats):
        return np.zeros((4, 0), np.int64)
    text = found.text[repeats]
    at = _runs(text, repeats - np.arange(len(repeats)))
    last = repeats[np.append(at[1:], len(repeats)) - 1] + words - 1
    first, text = repeats[at], text[at]
    place = number[text] - found.first[text]
    return np.stack([ids[text], tags[text], first + place, last + place])


def _later_windows(found: Passages, ids: np.ndarray, words: int) -> np.ndarray:
    """Windows (by first word, ascending) whose words also lie in a text of a smaller id."""
    windows = found.windows(words)
    owner = ids[found.text[windows]]
    mark = found.hashes(windows, windows + words - 1)
    order = np.argsort(mark, kind="stable")
    heads = _runs(mark[order])
    size = np.diff(np.append(heads, len(order)))
    shared = np.repeat(size > 1, size)
    order, heads = order[shared], (np.cumsum(size[size > 1]) - size[size > 1])
    if not len(order):
        return order
    size = size[size > 1]
    order = order[np.lexsort((owner[order], np.repeat(np.arange(len(size)), size)))]
    leader = np.repeat(order[heads], size)
    later = owner[order] > owner[leader]
    order, leader = order[later], leader[later]
    part = [found.part(i, i + words - 1) for i in windows[order]]
    same = np.fromiter((p == found.part(j, j + words - 1) for p, j in zip(part, windows[leader])), bool, len(order))
    if not same.all():  # different words under one hash: settle these windows by their words
        smallest: dict[bytes, int] = {}
        mixed = windows[np.isin(mark, mark[order[~same]])]
        for i in mixed:
            words_of = found.part(i, i + words - 1)
            smallest[words_of] = min(smallest.get(words_of, 2 ** 63), ids[found.text[i]])
        settled = [i for i in mixed if ids[found.text[i]] > smallest[found.part(i, i + words - 1)]]
        clean = windows[order[same]]
        return np.unique(np.concatenate([clean[~np.isin(clean, mixed)], np.array(settled, np.int64)]))
    return np.sort(windows[order])


def remove_repeats(docs: DataFrame, words: int = 13, text: str = "text", key: str = "doc_id",
                   keep_layout: bool = True) -> DataFrame:
    """``docs`` without the words that repeat a passage of a document with a smaller key.

    Adds ``n_words`` and ``n_removed``.  ``text`` becomes the kept words joined by
    one space; with ``keep_layout`` a text that loses nothing stays as it is.  Windows
    are judged on the input.  Null, empty and short texts lose nothing; rows
    without a key lose nothing and take nothing from others; rows that share a
    key take nothing from each other.  All other columns pass through.
    """
    if clash := {"n_words", "n_removed", "__cuts", "__tag"} & set(docs.columns):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    # Only where keys repeat must a text be told apart by more than its key.
    repeated = docs.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    tag = F.xxhash64(text) if repeated else F.lit(0).cast("long")
    narrow = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), tag.alias("tag"),
                                                     F.coalesce(text, F.lit("")).alias("text"))
    found = materialize(repeated_windows(narrow, words), "repeats").distinct()
    cuts = found.groupBy("id", "tag").agg(F.collect_list(F.struct("first", "last")).alias("__cuts"))
    marked = docs.withColumn("__tag", tag)
    joined = marked.join(cuts, (marked[key] == cuts["id"]) & (marked["__tag"] == cuts["tag"]), "left").select(
        *[marked[c] for c in docs.columns], F.col("__cuts.first").alias("__first"), F.col("__cuts.last").alias("__last"))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            kept, total, removed = [], [], []
            for value, first, last in zip(*(batch.column(c).to_pylist() for c in (text, "__first", "__last"))):
                own = (value or "").encode("utf-8", "surrogatepass").split()
                total.append(len(own))
                if first:
                    gone = np.zeros(len(own) + 1, np.int64)
                    np.add.at(gone, first, 1)
                    np.subtract.at(gone, np.array(last) + 1, 1)
                    own = [w for w, n in zip(own, np.cumsum(gone).tolist()) if not n]
                removed.append(total[-1] - len(own))
                kept.append(value if keep_layout and not removed[-1] else b" ".join(own).decode("utf-8", "surrogatepass"))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {text: pa.array(kept, pa.string()), "n_words": pa.array(total, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], names=schema.names)

    return joined.mapInArrow(cut, schema)
