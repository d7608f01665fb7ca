"""Documents as raw token ids in files, with constant-time access by key.

A store is a folder:

* ``payload/*.ids``: the ids of the documents, one after the other in ascending
  order of their keys, as little-endian unsigned integers of 2 or 4 bytes;
* ``index/*.npz``: a minimal perfect hash of the keys that fall into the file,
  and for each slot the key's fingerprint and the document's place;
* ``store.json``: the files in order, with the number of ids before each.

Files are written under names of their own by each task attempt, and only those that
Spark reports as finished are listed, so lost and repeated tasks do no harm.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tokens import slices, with_end, word_encoder
from caseflow.sinks.files import materialize

#: Keys in one index file, about.
INDEX_KEYS = 500_000
MAX_SHORT_ID = 65_535


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _url(path: str) -> str:
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys (unsigned 64-bit) as evenly spread numbers, differently for each seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    Each level is a bit field twice as large as the keys left: keys alone at
    their position are settled there, the others go on to the next level.  A key's
    slot is the number of settled positions before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.rank = np.concatenate([[0], np.cumsum(np.concatenate([*levels, np.zeros(0, bool)]))])
        self.first = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; keys that were not built in get any slot or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            at = (_mixed(keys[left], n) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[left[hit]] = self.rank[self.first[n] + at[hit]]
            left = left[~hit]
        return out


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                key: str = "doc_id", text: str = "text") -> None:
    """Encode every document, close it with ``end_id`` and write the store at ``path``.

    ``key`` must be a long.  Rows sharing a key are numbered in the order of
    their texts and each keep a place of their own; rows without a key come first.
    A null or empty text holds only ``end_id``.
    """
    path = _url(path)
    sorted_docs = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                   .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = "<u2" if encoder.largest_id <= MAX_SHORT_ID and end_id <= MAX_SHORT_ID else "<u4"
        system, root = _open(path)
        name = f"payload/{uuid.uuid4().hex}.ids"
        out, before, last, turn = None, 0, (), 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            if out is None:
                system.create_dir(f"{root}/payload", recursive=True)
                out = system.open_output_stream(f"{root}/{name}")
            offsets, ids = with_end(*encoder.encode(batch.column("text")), end_id)
            out.write(ids.astype(width).tobytes())
            turns = []
            for value in batch.column("key").to_pylist():
                turn = turn + 1 if value == last else 0
                last = value
                turns.append(turn)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(turns)), batch.column("key"), pa.array(turns, pa.int32()),
                 pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), pa.array([int(width[2])] * len(turns), pa.int32())],
                names=["file", "key", "turn", "offset", "length", "width"])
            before += int(offsets[-1])
        if out is not None:
            out.close()

    places = materialize(sorted_docs.mapInArrow(
        write, "file string, key long, turn int, offset long, length long, width int"), "token-places")

    # One row for each payload file, thus for each task.
    files = places.groupBy("file").agg(F.sum("length").alias("length"), F.first("width").alias("width"),
                                       F.min("key").alias("low"), F.count("key").alias("keyed")).collect()
    files.sort(key=lambda r: (r.low is not None and r.keyed > 0, r.low or 0))
    payload, before = [], 0
    for r in files:
        payload.append({"file": r.file, "start": before, "width": r.width})
        before += r.length
    numbers = {p["file"]: i for i, p in enumerate(payload)}
    buckets = max(1, -(-places.count() // INDEX_KEYS))

    def index(table: pa.Table) -> pa.Table:
        keys = _key(table.column("key"), table.column("turn"))
        found = PerfectHash.build(keys)
        slots = found.slots(keys)
        columns = {"print": (_mixed(keys, 99) >> np.uint64(32)).astype("<u4"),
                   "payload": np.array([numbers[f] for f in table.column("file").to_pylist()], "<u4"),
                   "offset": table.column("offset").to_numpy(), "length": table.column("length").to_numpy()}
        ordered = {}
        for label, values in columns.items():
            ordered[label] = np.empty_like(values)
            ordered[label][slots] = values
        data = io.BytesIO()
        np.savez(data, sizes=np.array([len(v) for v in found.levels]),
                 bits=np.packbits(np.concatenate(found.levels)), **ordered)
        system, root = _open(path)
        system.create_dir(f"{root}/index", recursive=True)
        name = f"index/{uuid.uuid4().hex}.npz"
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(data.getvalue())
        return pa.table([table.column("bucket").slice(0, 1), pa.array([name])], names=["bucket", "file"])

    written = (places.withColumn("bucket", _bucket("key", "turn", buckets)).groupBy("bucket")
               .applyInArrow(index, "bucket int, file string"))
    listed = {r.bucket: r.file for r in written.collect()}
    system, root = _open(path)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/store.json") as out:
        out.write(json.dumps({"payload": payload, "index": [listed.get(b) for b in range(buckets)]}).encode())


def _bucket(key: str, turn: str, buckets: int):
    return F.pmod(F.xxhash64(key, turn), F.lit(buckets)).cast("int")


def _key(key: pa.ChunkedArray, turn: pa.ChunkedArray) -> np.ndarray:
    """One 64-bit number for each (key, turn); a null key counts as the largest long."""
    keys = key.fill_null(2 ** 63 - 1).to_numpy().view(np.uint64)
    turns = turn.to_numpy().astype(np.uint64)
    return np.where(turns > 0, _mixed(keys, 7) + _mixed(turns, 8), keys)


def find_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Where the documents in ``keys`` (key, turn) lie: (key, turn, file, offset, length, start).

    ``start`` is the number of ids of all documents before.  Keys that the store lacks
    are left out (one in four billion may be taken for another).
    """
    path = _url(path)
    store = _manifest(path)
    starts = np.array([p["start"] for p in store["payload"]] or [0])

    def look(table: pa.Table) -> pa.Table:
        name = store["index"][table.column("bucket")[0].as_py()]
        system, root = _open(path)
        if name is None:
            return pa.table({c: pa.array([], t) for c, t in _PLACE})
        with system.open_input_stream(f"{root}/{name}") as source:
            index = np.load(io.BytesIO(source.read()))
            index = {n: index[n] for n in index.files}
        bits = np.unpackbits(index["bits"], count=int(index["sizes"].sum())).astype(bool)
        found = PerfectHash(np.split(bits, np.cumsum(index["sizes"])[:-1]))
        keys = _key(table.column("key"), table.column("turn"))
        slot = found.slots(keys)
        known = (slot >= 0) & (index["print"][slot] == (_mixed(keys, 99) >> np.uint64(32)))
        at = slot[known]
        table = table.filter(pa.array(known))
        file = index["payload"][at].astype(np.int32)
        return pa.table([table.column("key"), table.column("turn"), file, index["offset"][at], index["length"][at],
                         starts[file] + index["offset"][at]], names=[c for c, _ in _PLACE])

    routed = keys.select("key", "turn", _bucket("key", "turn", len(store["index"])).alias("bucket"))
    return routed.groupBy("bucket").applyInArrow(look, "key long, turn int, file int, offset long, length long, start long")


_PLACE = [("key", pa.int64()), ("turn", pa.int32()), ("file", pa.int32()), ("offset", pa.int64()),
          ("length", pa.int64()), ("start", pa.int64())]


def _manifest(path: str) -> dict:
    system, root = _open(path)
    with system.open_input_stream(f"{root}/store.json") as source:
        return json.loads(source.read())


def read_ids(path: str, places: DataFrame) -> DataFrame:
    """The rows of ``places`` with their ids (little-endian unsigned 32-bit) in column ``ids``.

    Each task reads its documents file by file from front to back.
    """
    path = _url(path)
    payload = _manifest(path)["payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(path)
        name, source = None, None
        for whole in batches:
            for batch in (whole.slice(at, 1_000) for at in range(0, whole.num_rows, 1_000)):
                values = []
                for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                    width = payload[file]["width"]
                    if file != name:
                        name, source = file, system.open_input_file(f"{root}/{payload[file]['file']}")
                    raw = source.read_at(length * width, offset * width)
                    values.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())],
                                                 names=[*batch.schema.names, "ids"])

    ordered = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, ", ".join(f"`{c}` {t}" for c, t in [*places.dtypes, ("ids", "binary")]))
