"""Texts rearranged so that a model learns to fill in a missing middle.

A text's units are words with the white space before them.  Finding the cuts
needs no look at single characters: the texts of a batch are read as 64-bit
words, arithmetic on whole words marks the bytes that end a unit, bit counts tell
how many marks lie before each word, and a search in those counts followed by a
choice within one word gives the place of any unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.text_bytes import text_bytes
from caseflow.llm.tokens import slices

#: Signs before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _every(byte: int) -> np.uint64:
    """A word with ``byte`` in each of its eight places."""
    return np.uint64(byte * 0x0101010101010101)


def _as_words(raw: np.ndarray) -> np.ndarray:
    """``raw`` as little-endian 64-bit words, with at least one zero byte after it."""
    padded = np.zeros(len(raw) // 8 * 8 + 8, np.uint8)
    padded[:len(raw)] = raw
    return padded.view("<u8")


class Marks:
    """Marked bytes of a buffer: the top bit of each is set in ``words``."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marks before byte ``at``."""
        below = (np.uint64(1) << (at % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self._before[at // 8] + np.bitwise_count(self._words[at // 8] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Byte of the mark with this number, from 0."""
        word = np.searchsorted(self._before, number, "right") - 1
        left, bits, one = number - self._before[word], self._words[word], np.uint64(1)
        for passed in range(7):
            bits = np.where(left > passed, bits & (bits - one), bits)
        return word * 8 + np.bitwise_count((bits & ~(bits - one)) - one) // 8


def unit_ends(bounds: np.ndarray, raw: np.ndarray) -> Marks:
    """The last byte of each unit of the texts ``raw[bounds[i]:bounds[i + 1]]``."""
    words = _as_words(raw)
    low, top = words & _every(0x7F), _every(0x80)
    # Sums that stay below 256 in each byte; their top bit tells the outcome.
    tab_on, after_return = low + _every(0x80 - 0x09), low + _every(0x80 - 0x0E)
    no_space = (low ^ _every(0x20)) + _every(0x7F)
    white = ((tab_on & ~after_return) | ~no_space) & ~words & top
    following = (white >> np.uint64(8)) | (np.append(white[1:], np.uint64(0)) << np.uint64(56))
    ends = following & ~white
    ends.view(np.uint8)[bounds[1:][np.diff(bounds) > 0] - 1] = 0x80
    return Marks(ends)


def characters(raw: np.ndarray) -> Marks:
    """The first byte of each character."""
    words = _as_words(raw)
    return Marks((~words | words << np.uint64(1)) & _every(0x80))


def _draws(key: str, seed: int, count: int) -> list[Column]:
    """Numbers below 2^32 that depend on the row's key and the seed alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with about ``percent`` of the texts rearranged around a random middle.

    Adds ``units``, ``form``, ``prefix_chars`` and ``middle_chars``.  In the form ``psm``
    a text becomes prefix, suffix, middle, each after its sign; in ``spm``, which
    ``suffix_first_percent`` of the rearranged texts get, suffix, prefix, middle.  Others
    are ``plain``: unchanged, with null lengths.  So are null texts, which become
    empty, and texts that hold one of the signs.  The draw depends on the key and
    ``seed`` alone, so equal keys are drawn alike; a null key counts as empty.
    ``original_text`` gives the text back.  All other columns pass through.
    """
    added = [T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
             T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())]
    if clash := {*(f.name for f in added), "__first", "__second"} & set(docs.columns):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    first, second, chosen, order = _draws(key, seed, 4)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    signs = [F.contains(whole, F.lit(s)) for s in (PREFIX, SUFFIX, MIDDLE)]
    plain = (whole == "") | signs[0] | signs[1] | signs[2] | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = docs.select(*(whole.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns),
                        form.alias("form"), first.alias("__first"), second.alias("__second"))
    schema = T.StructType([*(T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.schema), *added])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for wide in batches for part in slices(wide, text)):
            bounds, raw = text_bytes(batch.column(text))
            ends, letters = unit_ends(bounds, raw), characters(raw)
            before = ends.rank(bounds)
            units = np.diff(before)
            drawn = np.sort([batch.column(c).to_numpy() % (units + 1) for c in ("__first", "__second")], axis=0)
            # A cut after no unit is the text's start.
            cuts = [np.where(d > 0, ends.select(np.maximum(before[:-1] + d - 1, 0)) + 1, bounds[:-1]) for d in drawn]
            form, data = batch.column("form").to_pylist(), raw.tobytes()
            texts = [_arranged(f, data[a:b], data[b:c], data[c:d])
                     for f, a, b, c, d in zip(form, bounds.tolist(), *(c.tolist() for c in cuts), bounds[1:].tolist())]
            chars = [letters.rank(at) for at in (bounds[:-1], *cuts)]
            plain = np.array([f == "plain" for f in form])
            own = dict(zip(batch.schema.names, batch.columns))
            own |= {text: pa.array(texts, pa.binary()).cast(pa.string()), "units": pa.array(units),
                    "prefix_chars": pa.array(chars[1] - chars[0], mask=plain),
                    "middle_chars": pa.array(chars[2] - chars[1], mask=plain)}
            yield pa.RecordBatch.from_arrays([own[n] for n in schema.names], names=schema.names)

    return drawn.mapInArrow(rearrange, schema)


def _arranged(form: str, prefix: bytes, middle: bytes, suffix: bytes) -> bytes:
    start, end, gap = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if form == "plain":
        return prefix + middle + suffix
    return b"".join([start, prefix, end, suffix, gap, middle] if form == "psm" else
                    [end, suffix, start, prefix, gap, middle])


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``text``."""
    head, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)

    def parts(sign: str) -> tuple[Column, Column]:
        first = F.substring_index(head, sign, 1)
        return F.substring(first, len(sign) + 1, 2 ** 31 - 1), F.substring_index(head, sign, -1)

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(text))
