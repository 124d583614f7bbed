"""Token sequences in length-delimited binary files, with an index for reads in any order.

A file is a run of TFRecord frames: the length of the data (8 bytes), its masked checksum (4), the
data, and the data's masked checksum (4). All numbers are little-endian and checksums are CRC-32C.
The data of a frame are one flag byte, the document id (8 bytes) and the ids, 2 or 4 bytes each.

The index is a table with one row per sequence: where it lies and how many ids come before it. It
is written by Spark's commit protocol as the last step, so it names only the files of tasks that
succeeded. What a lost or repeated task wrote is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusewatch.llm.bytewords import model_file, word_encoder
from fusewatch.session import ship_package, work_folder
from fusewatch.sources.tables import read_table

#: Documents encoded at once, bytes after which a task starts another file, and bytes read by a task.
ROWS, FILE_BYTES, TASK_BYTES = 512, 256 << 20, 16 << 20
INDEX = "doc_id long, part int, file string, offset long, size long, first long, n_tokens long"
_WIDE, _NO_ID = 1, 2
_HEAD, _HEAD_SIZE = "<Bq", 9
#: Bytes per lane when checksums are computed side by side.
_LANE = 512


def _steps() -> np.ndarray:
    """CRC-32C register after two bytes, for every value of its low half."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0x82F63B78), one >> 1)
    two = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(2):
        two = one[two & 255] ^ two >> 8
    return two


_STEP = _steps()


def _over(register: np.ndarray, words: Iterator[np.ndarray]) -> np.ndarray:
    for w in words:
        register = _STEP[(register ^ w) & 0xFFFF] ^ register >> 16
    return register


#: The register after a lane of zero bytes, for each value of each of its four bytes.
_SKIP = _over(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None],
              [np.uint32(0)] * (_LANE // 2))


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of every part; a part has 4 bytes at least.

    Parts are filled up with leading zeros and cut into lanes, which run side by side. The lanes of
    a part are then joined from first to last. Zeros before the data leave an empty register alone.
    """
    if not parts:
        return np.zeros(0, np.uint32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    lanes = -(-sizes // _LANE)
    ends = np.cumsum(lanes)
    data = np.frombuffer(b"".join(p.rjust(n, b"\0") for p, n in zip(parts, (lanes * _LANE).tolist())), np.uint8).copy()
    data[(ends * _LANE - sizes)[:, None] + np.arange(4)] ^= 255
    found = _over(np.zeros(ends[-1], np.uint32), data.view("<u2").reshape(-1, _LANE // 2).T.astype(np.uint32))
    crc = np.zeros(len(parts), np.uint32)
    order = np.argsort(-lanes, kind="stable")
    first, counts = (ends - lanes)[order], lanes[order]
    for k in range(counts[0]):
        live = order[:np.searchsorted(-counts, -k, "left")]
        moved = crc[live]
        crc[live] = (_SKIP[0][moved & 255] ^ _SKIP[1][moved >> 8 & 255] ^ _SKIP[2][moved >> 16 & 255]
                     ^ _SKIP[3][moved >> 24] ^ found[first[:len(live)] + k])
    crc ^= np.uint32(0xFFFFFFFF)
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def framed(parts: list[bytes]) -> list[bytes]:
    """Every part with its length and checksums around it."""
    lengths = [struct.pack("<Q", len(p)) for p in parts]
    return [b"".join((n, a, p, b)) for n, a, p, b in zip(
        lengths, map(np.uint32.tobytes, masked_checksums(lengths)), parts, map(np.uint32.tobytes, masked_checksums(parts)))]


def write_sequences(docs: DataFrame, path: str, end: int | None = 2, folder: str | None = None) -> None:
    """Encode the texts of ``docs`` (``doc_id, text``) and write them under ``path`` by ascending id.

    ``end`` is appended to every sequence. ``folder`` holds the tokenizer file and defaults to the
    environment variable TOKENIZER_DIR. NULL texts are empty. A NULL id comes first, and rows with
    equal ids all stay, ordered by the hash of their texts. ``path`` must be new and lie on storage
    that all executors share: a local or network folder, HDFS or an object store. Other columns of
    ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    model, data = model_file(folder), f"{path}/data"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(data)
        store.create_dir(root)
        encoder, part = word_encoder(model), TaskContext.get().partitionId()
        last = b"" if end is None else np.array([end], encoder.dtype).tobytes()
        wide, out, name, at, before = encoder.dtype.itemsize == 4, None, "", 0, 0
        try:
            for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"part-{part:06d}-{uuid.uuid4().hex}.tfrecord", 0
                    out = store.open_output_stream(f"{root}/{name}")
                ids = [x + last for x in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
                keys = batch.column("doc_id").to_pylist()
                frames = framed([struct.pack(_HEAD, wide * _WIDE + (k is None) * _NO_ID, k or 0) + x for k, x in zip(keys, ids)])
                out.write(b"".join(frames))
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // encoder.dtype.itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([part] * len(keys), pa.int32()), pa.array([name] * len(keys)),
                    pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array(before + np.cumsum(counts) - counts), pa.array(counts)],
                    ["doc_id", "part", "file", "offset", "size", "first", "n_tokens"])
                at, before = at + int(sizes.sum()), before + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
    ordered = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per sequence; ``start`` is the number of ids in all sequences before it."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    return index.join(bases, "part").withColumn("start", F.col("first") + F.col("_base")).drop("_base", "first")


def _sequences(path: str, index: DataFrame, columns: list[str], make: Callable, kinds: str) -> DataFrame:
    """Read the sequences that ``index`` names, in its order, and add what ``make`` returns for their ids."""
    ship_package(index.sparkSession)
    data, kept = f"{path}/data", [c for c in index.columns if c not in ("doc_id", *columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(data)
        source, opened = None, None
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            files, offsets, sizes = (batch.column(c).to_pylist() for c in ("file", "offset", "size"))
            found, k = [], 0
            while k < len(files):
                to, end = k + 1, offsets[k] + sizes[k]
                while to < len(files) and files[to] == files[k] and offsets[to] == end and end - offsets[k] < TASK_BYTES:
                    to, end = to + 1, end + sizes[to]
                if opened != files[k]:
                    source, opened = store.open_input_file(f"{root}/{files[k]}"), files[k]
                run_of = source.read_at(end - offsets[k], offsets[k])
                found += [run_of[offsets[j] - offsets[k]:offsets[j] - offsets[k] + sizes[j]] for j in range(k, to)]
                k = to
            parts = [x[12:-4] for x in found]
            if framed(parts) != found:
                raise OSError(f"damaged sequences in {data}")
            heads = [struct.unpack_from(_HEAD, p) for p in parts]
            ids = [np.frombuffer(p, "<u4" if h[0] & _WIDE else "<u2", offset=_HEAD_SIZE) for p, h in zip(parts, heads)]
            keys = pa.array([None if h[0] & _NO_ID else h[1] for h in heads], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, *make(ids), *(batch.column(c) for c in kept)],
                                             ["doc_id", *columns, *kept])
        if source is not None:
            source.close()

    rest = "".join(f", `{c}` {index.schema[c].dataType.simpleString()}" for c in kept)
    return index.mapInArrow(run, f"doc_id long, {kinds}{rest}")


def _lists(ids: list[np.ndarray]) -> list[pa.Array]:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))]


def read_sequences(path: str, index: DataFrame) -> DataFrame:
    """The sequences named by rows of the index, as ``doc_id, ids`` and the other columns of ``index``.

    They come in the order of ``index``: sort it by a random number for a shuffled read, or pass a
    part of it. Checksums are checked.
    """
    return _sequences(path, index, ["ids"], _lists, "ids array<int>")


def _digests(ids: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())]


def spread(index: DataFrame) -> DataFrame:
    """The index in storage order, in as many parts as the volume of the sequences needs."""
    total = index.agg(F.sum("size")).first()[0] or 0
    return index.repartitionByRange(total // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")


def stored_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences and read the files back: position, length and checksum."""
    path = work_folder(spark, "llm-sequences")
    write_sequences(read_table(spark, tables_dir, "documents"), path)
    found = _sequences(path, spread(read_index(spark, path)), ["n_tokens", "ids_crc32"], _digests,
                       "n_tokens long, ids_crc32 long")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")
