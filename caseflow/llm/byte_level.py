"""Token ids of byte-level BPE vocabularies, each distinct stretch of text encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseflow.llm.text_bytes import text_bytes

#: Distinct stretches a Python worker remembers before it starts afresh, and the longest of them in bytes.
REMEMBERED, REMEMBERED_BYTES = 800_000, 200


def _among(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


_LETTER = _among((0x41, 0x5A), (0x61, 0x7A))
_OTHER_ASCII = ~_LETTER & _among((0, 0x7F))
_WHITE = _among((0x09, 0x0A), (0x0D, 0x0D), (0x20, 0x20))
#: First bytes of characters that are surely not white space.
_SOLID = _among((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))


def _cuts(bounds: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Bytes before which the text may be parted without changing its tokens.

    The vocabulary's split rule keeps letters together, lets one space join what
    follows it, and takes the last white space before other text apart from the
    rest.  So a new token always begins after a letter that something else
    follows, at the last white space before other text, and after that one
    unless it is a space.  Characters whose kind the first byte leaves open part nothing.
    """
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    if len(raw) > 1:
        letter = _LETTER[raw]
        # Letters of Latin-1, all but the signs for times and division.
        letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
        cut[1:-1] |= letter[:-1] & _OTHER_ASCII[raw[1:]]
        white = _WHITE[raw[:-1]] & _SOLID[raw[1:]] & ~cut_between(bounds, len(raw))
        cut[:-2] |= white
        cut[1:-1] |= white & (raw[:-1] != 0x20)
    return cut


def cut_between(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each byte but the last: whether its text ends with it."""
    ends = np.zeros(size + 1, bool)
    ends[bounds] = True
    return ends[1:-1]


class ByteLevelEncoder:
    """Encodes texts stretch by stretch, each distinct one once.

    Texts that spell out an added token, such as an end marker, are encoded
    whole.  The memory is bounded; dropping it changes nothing but speed.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[bytes, bytes] = {}
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]]; null is empty."""
        texts = texts.fill_null("") if texts.null_count else texts
        bounds, raw = text_bytes(texts)
        cut = _cuts(bounds, raw)
        for added in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, added).to_numpy(zero_copy_only=False)):
                cut[bounds[row] + 1:bounds[row + 1]] = False
        starts = np.flatnonzero(cut)  # its last entry is the end
        stretches = pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                          [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw)])
        coded = stretches.dictionary_encode()
        # Each stretch's ids in turn lie side by side in the taken array.
        taken = pa.array(self._ids(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        _, ends, values = taken.buffers()
        after = np.frombuffer(ends, np.int32)[:len(taken) + 1].astype(np.int64) // 4
        return after[np.searchsorted(starts, bounds)], np.frombuffer(values, "<u4")[:after[-1]]

    def _ids(self, stretches: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        ids = list(map(self._known.get, stretches))
        new = [i for i, found in enumerate(ids) if found is None]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            coded = self._tokenizer.encode_batch_fast([stretches[i].decode() for i in part], add_special_tokens=False)
            for i, found in zip(part, coded):
                ids[i] = np.array(found.ids, "<u4").tobytes()
                if len(stretches[i]) <= REMEMBERED_BYTES:
                    self._known[stretches[i]] = ids[i]
        return ids


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return ByteLevelEncoder(path)
