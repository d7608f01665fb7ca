"""Token ids of whole texts, computed in Arrow batches on the executors."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Distinct words a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Valid for tokenizers that drop white space and part letters from marks
    before anything else, where the ids of a text are those of its words in
    turn.  The memory of words is bounded; dropping it changes nothing but speed.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]]; null is empty."""
        # A full stop or comma closing a word is a word of its own: fewer distinct words.
        parted = pc.replace_substring_regex(pc.fill_null(texts, ""), r"(\pL)([.,]\s)", r"\1 \2")
        words = pc.ascii_split_whitespace(parted)
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        new = [w for w in vocabulary if w not in known]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(
                    part, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()
        pieces = [known[w] for w in vocabulary]
        flat = np.frombuffer(b"".join(pieces), "<u4")
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        codes = coded.indices.to_numpy(zero_copy_only=False)
        size = sizes[codes]
        after = np.cumsum(size)
        source = (np.cumsum(sizes) - sizes)[codes] - (after - size)
        ids = flat[np.repeat(source, size) + np.arange(after[-1] if len(after) else 0)]
        return np.concatenate([[0], np.concatenate([[0], after])[ends]]), ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(path)


def with_end(offsets: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after the ids of each."""
    shifted = offsets + np.arange(len(offsets))
    out = np.empty(len(ids) + len(offsets) - 1, "<u4")
    ends = np.zeros(len(out), bool)
    ends[shifted[1:] - 1] = True
    out[ends] = end_id
    out[~ends] = ids
    return shifted, out


def binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Binary values cut from one contiguous array at ``bounds`` (in items)."""
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1,
        [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def slices(batch: pa.RecordBatch, text: str, limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``limit`` bytes of text each."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 keep: Sequence[str] = ("doc_id",), text: str = "text", compact: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut every ``capacity`` ids.

    Returns the columns ``keep`` and ``piece`` (from 0), ``start`` (ids of the
    document before the piece), ``length`` and ``ids`` (little-endian unsigned
    32-bit; if ``compact``, 16-bit where all ids of the vocabulary fit).  A null
    or empty text is one piece holding only ``end_id``.
    """
    own = ("piece", "start", "length", "ids")
    if clash := set(own) & set(keep):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    narrow = docs.select(*keep, docs[text].cast("string").alias("__text"))
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = "<u2" if compact and max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        for batch in (part for whole in batches for part in slices(whole, "__text")):
            offsets, ids = with_end(*encoder.encode(batch.column("__text")), end_id)
            ids = ids.astype(width, copy=False)
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(total[row] - start, capacity)
            bounds = np.concatenate([offsets[row] + start, offsets[-1:]])
            kept = [batch.column(c).take(pa.array(row)) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), binary_array(bounds, ids)], names=schema.names)

    return narrow.mapInArrow(cut, schema)
