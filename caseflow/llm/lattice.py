"""Language-model scores from a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of a given
vocabulary, each piece weighing its unigram probability: one forward recursion in log
space.  The piece probabilities are fitted by expectation maximisation to the
distinct words of the training texts, which new words resemble more than
frequent ones do.  Training words are pieces of their own too, so frequent words
get their frequency and new ones what their parts are worth.

Texts of different kinds, such as languages, share few words.  So every kind of
training text has probabilities of its own, and a text's probability is the sum over the
kinds it may belong to.  Only training texts need to say what kind they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from caseflow.llm.tokens import slices
from caseflow.sinks.files import materialize

START = "▁"
#: Passes of expectation maximisation.
PASSES = 3
#: Log probability of a character without a piece, and of each of its bytes.
UNKNOWN, BYTE = np.log(1e-5), np.log(1 / 256)
#: Most frequent words that every task holds; all others are joined.
FREQUENT = 200_000
#: Kinds of texts told apart: the most frequent ones, and one for all others.
KINDS = 8

#: Characters of words of equal length that are worked on at once.
CHARACTERS = 50_000

_FACTOR = 0x9E3779B97F4A7C15 | 1


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """_FACTOR to the powers 1, 2, ... and to 0, -1, ..."""
    rise = np.cumprod(np.full(length, _FACTOR, np.uint64))
    fall = np.cumprod(np.full(length, pow(_FACTOR, -1, 2 ** 64), np.uint64))
    return rise, np.concatenate([[np.uint64(1)], fall])


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary; a word's first piece begins with START."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Lattice:
    """All segmentations of many words at once."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        """``scores``: log probability of each piece, or a row of them for each kind of text."""
        self.longest = max(map(len, pieces))
        powers = _powers(self.longest)[0].tolist()
        keys = np.array([sum((ord(c) + 1) * powers[i] for i, c in enumerate(p)) % 2 ** 64 for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.scores = keys[self.order], np.atleast_2d(scores)[:, self.order]
        # Where the keys with each beginning of 20 bits start, and how many share one at most.
        self.starts = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.shared = int(np.bincount((self.keys >> np.uint64(44)).astype(np.int64)).max())
        self.keys = np.append(self.keys, np.uint64(0))  # ends the search; no part has key 0

    def _find(self, parts: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these keys, or -1."""
        at = self.starts[parts >> np.uint64(44)]
        for _ in range(self.shared - 1):
            at += self.keys[at] < parts
            np.minimum(at, len(self.keys) - 1, out=at)
        return np.where(self.keys[at] == parts, at, -1)

    def _edges(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(piece number or -1, log probability without a piece) of the parts of 1, 2, ... characters by start."""
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        powers, inverse = _powers(codes.shape[1])
        np.cumsum((codes + np.uint64(1)) * powers, axis=1, out=sums[:, 1:])
        edges = []
        for size in range(1, min(self.longest, codes.shape[1]) + 1):
            part = (sums[:, size:] - sums[:, :-size]) * inverse[:sums.shape[1] - size]
            other = np.float64(-np.inf)
            if size == 1:
                other = UNKNOWN + (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)) * BYTE
            edges.append((self._find(part), other))
        return edges

    def _weigh(self, edges: list[tuple[np.ndarray, np.ndarray]], kind: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The edges with their log probability in texts of a kind."""
        return [(number, np.where(number >= 0, self.scores[kind][number], other)) for number, other in edges]

    @staticmethod
    def _forward(edges: list[tuple[np.ndarray, np.ndarray]], length: int) -> np.ndarray:
        total = np.zeros((length + 1, len(edges[0][0])))
        for end in range(1, length + 1):
            ways = np.stack([total[end - size] + edges[size - 1][1][:, end - size]
                             for size in range(1, min(len(edges), end) + 1)])
            top = ways.max(axis=0)
            total[end] = top + np.log(np.exp(ways - top).sum(axis=0))
        return total

    def _groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, character codes) of words of equal length, some CHARACTERS at once."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(size).tolist():
            some = np.flatnonzero(size == length)
            step = max(1, CHARACTERS // (length + 1))
            for at in range(0, len(some), step):
                own = some[at:at + step]
                text = "".join(START + words[i] for i in own)
                yield own, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(own), -1).astype(np.uint64)

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of the summed probability of all segmentations: a row for each kind, a column for each word."""
        out = np.zeros((len(self.scores), len(words)))
        for own, codes in self._groups(words):
            edges = self._edges(codes)
            for kind in range(len(out)):
                out[kind, own] = self._forward(self._weigh(edges, kind), codes.shape[1])[-1]
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray, kind: int = 0) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        out = np.zeros(len(self.order) + 1)  # the first is for parts without a piece
        for own, codes in self._groups(words):
            length = codes.shape[1]
            edges = self._weigh(self._edges(codes), kind)
            ahead = self._forward(edges, length)
            turned = [(number[:, ::-1], score[:, ::-1]) for number, score in edges]
            behind = self._forward(turned, length)[::-1]
            for size, (number, score) in enumerate(edges, 1):
                share = np.exp(ahead[:-size].T + score + behind[size:].T - ahead[-1][:, None]) * counts[own, None]
                out += np.bincount(number.ravel() + 1, share.ravel(), len(out))
        back = np.zeros(len(self.order))
        back[self.order] = out[1:]
        return back


def _words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def _real(words: pa.Array) -> pa.Array:
    return words.filter(pc.not_equal(words, ""))


def _number_kinds(texts: DataFrame) -> tuple[DataFrame, list[int]]:
    """``texts`` with their ``kind`` as a number, and the training texts of each kind."""
    found = texts.where("train").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()
    number = F.lit(len(found))
    for i, r in enumerate(found):
        number = F.when(F.col("kind").eqNullSafe(F.lit(r["kind"])), i).otherwise(number)
    others = texts.where("train").count() - sum(r["count"] for r in found)
    sizes = [r["count"] for r in found] + [others] * (others > 0)
    return texts.withColumn("kind", number), sizes or [0]


def word_counts(docs: DataFrame, kinds: int) -> DataFrame:
    """(word, n, by_kind): all words of ``docs`` (text, train, kind) with their count in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words of other texts count 0 times, as kind -1.
            group = np.where(batch.column("train").to_numpy(zero_copy_only=False), batch.column("kind").to_numpy(), -1)
            for kind in np.unique(group).tolist():
                found = _real(_words(batch.column("text").filter(pa.array(group == kind))).flatten()).value_counts()
                number = found.field(1) if kind >= 0 else pa.array(np.zeros(len(found), np.int64))
                yield pa.RecordBatch.from_arrays([found.field(0), pa.array(np.full(len(found), kind, np.int32)), number],
                                                 names=["word", "kind", "n"])

    counts = docs.select("text", "train", "kind").mapInArrow(count, "word string, kind int, n long")
    each = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(kinds)]
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.array(*each).alias("by_kind"))


def _table(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of equal length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _runs(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The batches joined to some ``rows`` each, so that many words of equal length come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def fit_pieces(words: DataFrame, pieces: list[str], kinds: int) -> np.ndarray:
    """Log probabilities of ``pieces`` in each kind, fitted to the ``words`` seen in its training texts, each counted once."""
    scores = np.full((kinds, len(pieces)), -np.log(len(pieces)))
    for _ in range(PASSES):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces, scores), np.zeros(scores.shape)
            for batch in _runs(batches):
                for kind, seen in enumerate(_table(batch.column("by_kind"), kinds).T > 0):
                    own = batch.column("word").filter(pa.array(seen)).to_pylist()
                    total[kind] += lattice.expected_pieces(own, np.ones(len(own)), kind)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["piece", "n"])

        found = words.where("n > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        total = np.full(scores.size, 0.01)  # a piece never used stays possible
        for piece, n in found:
            total[piece] += n
        total = total.reshape(scores.shape)
        scores = np.log(total / total.sum(axis=1, keepdims=True))
    return scores


def score_texts(docs: DataFrame, train: Column, vocabulary: str, text: str = "text", key: str = "doc_id",
                kind: str | None = None) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``train`` is true.

    Texts are lower-cased (A-Z) and read as words between ASCII white space, then one
    end.  Column ``kind`` tells kinds of training texts apart; null is a kind of its own.  Returns
    ``key``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model of whole words) and ``score`` (the
    lattice model).  A null text is empty and has only its end; a null ``train`` counts as true.
    Repeated rows each get a row.
    """
    source, sizes = _number_kinds(docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(train, F.lit(True)).alias("train"),
        (F.col(kind) if kind else F.lit(None).cast("string")).alias("kind")))
    width, ends, texts = len(sizes), np.array(sizes), sum(sizes)
    words = materialize(word_counts(source, width), "word-counts")
    own = [F.col("by_kind")[k] for k in range(width)]
    total, distinct, *figures = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
        *(f for n in own for f in (F.coalesce(F.sum(n), F.lit(0)), F.count_if(n > 0), F.count_if(n == 1)))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    tokens, seen, once = np.array(figures).reshape(-1, 3).T
    tokens, seen = np.maximum(tokens + ends, 1), seen + (ends > 0)
    # New words are as likely as words seen once are frequent; all counts pay for them equally.
    discount = np.maximum(once, 1) / np.maximum(seen + 1, 1)
    pieces = read_pieces(vocabulary)
    scores = fit_pieces(words, pieces, width)

    def mark(found: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Log10 probability from the lattice's (natural log) and the word's count; a column for each kind."""
        if not texts:
            return found / np.log(10)
        known = np.maximum(count - discount, 0) / tokens
        return np.logaddexp(found + np.log(np.maximum(discount * seen, 1e-9) / tokens), np.log(np.maximum(known, 1e-300))) / np.log(10)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, scores)
        for batch in _runs(batches):
            found = lattice.log_probability(batch.column("word").to_pylist()).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), _lists(mark(found, _table(batch.column("by_kind"), width)))],
                names=["word", "n", "score"])

    rated = materialize(words.mapInArrow(rate, "word string, n long, score array<double>"), "word-scores")
    least = _least_count(words)
    frequent = rated.where(F.col("n") >= least).toArrow()  # at most FREQUENT words
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent.column("word").combine_chunks(), frequent.column("n").to_numpy(),
         _table(frequent.column("score").combine_chunks(), width)))
    end = mark(np.full((1, width), -np.inf), ends)[0] if texts else np.zeros(1)

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 1) / (total + distinct + 1))

    key_type = source.schema["key"].dataType

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, value = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole, "text", 30_000_000)):
            lists = _words(batch.column("text"))
            owner = pc.list_parent_indices(lists).to_numpy()
            coded = lists.flatten().dictionary_encode()
            real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
            at = pc.index_in(coded.dictionary, known).to_numpy(zero_copy_only=False)
            code = coded.indices.to_numpy()
            owner, code = owner[real[code]], code[real[code]]
            held = ~np.isnan(at)
            place = np.where(held, at, 0).astype(np.int64)
            per_word = np.zeros((2 + width, len(at)))
            if len(known):
                per_word = np.stack([n[place] > 0, base(n[place]), *value[place].T]) * held
            size = batch.num_rows
            sums = [np.bincount(owner, w[code], size) for w in per_word]
            number = row + np.arange(size)
            row += size
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), batch.column("key"), batch.column("train"), pa.array([None] * size, pa.string()),
                 pa.array(np.bincount(owner, minlength=size) + 1), pa.array(sums[0].astype(np.int64) + (texts > 0)),
                 pa.array(sums[1] + base(np.array(texts))), _lists(np.stack(sums[2:], axis=1) + end)], names=columns)
            rare = ~held[code]
            pair, times = np.unique(owner[rare].astype(np.int64) * len(at) + code[rare], return_counts=True)
            blank = len(pair)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[pair // max(1, len(at))]), pa.nulls(blank, to_arrow_type(key_type)), pa.nulls(blank, pa.bool_()),
                 coded.dictionary.take(pa.array(pair % max(1, len(at)))), pa.array(times), pa.nulls(blank, pa.int64()),
                 pa.nulls(blank, pa.float64()), pa.nulls(blank, pa.list_(pa.float64()))], names=columns)

    columns = ["row", "key", "train", "word", "tokens", "known", "base", "score"]
    parts = materialize(source.select("key", "text", "train").mapInArrow(
        look, f"row long, key {key_type.simpleString()}, train boolean, word string, tokens long, known long, base double, "
              "score array<double>"), "text-scores")
    rare = parts.where("word is not null").select("row", "word", "tokens").join(rated.where(F.col("n") < least), "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("tokens")).otherwise(0)).alias("more_known"),
        F.sum(F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))) * F.col("tokens")).alias("more_base"),
        *(F.sum(F.col("score")[k] * F.col("tokens")).alias(f"more_{k}") for k in range(width)))

    def added(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    # The sum over all kinds, each as likely as its share of the training texts.
    share = np.log10(np.maximum(ends, 1) / max(texts, 1))
    by_kind = F.array(*(F.col("score")[k] + added(f"more_{k}") + F.lit(float(share[k])) for k in range(width)))
    likeliest = F.array_max("by_kind")
    chance = F.aggregate("by_kind", F.lit(0.0), lambda sum_, one: sum_ + F.pow(F.lit(10.0), one - likeliest))
    return parts.where("word is null").join(rare, "row", "left").withColumn("by_kind", by_kind).select(
        F.col("key").alias(key), "train", F.col("tokens").alias("n_tokens"),
        (F.col("known") + added("more_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + added("more_base")).alias("base_score"), (likeliest + F.log10(chance)).alias("score"))


def _least_count(words: DataFrame) -> int:
    """Least count at which no more than FREQUENT words remain."""
    # Words by magnitude of their count: a few hundred rows at any size.
    step = F.floor(F.log2(F.col("n")) * 8)
    steps = words.where("n > 0").groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    held, least = 0, 2 ** 62
    for r in sorted(steps.collect(), key=lambda r: -r.step):
        held += r.words
        if held > FREQUENT:
            break
        least = r.least
    return least
