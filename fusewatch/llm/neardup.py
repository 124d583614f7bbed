"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

1. Every document becomes the set of its hashed word shingles and a signature of b-bit MinHash
   values. Documents with equal sets form one class, which is handled once.
2. Signatures are cut into chunks. Two signatures that differ in fewer than twice as many values
   as there are chunks have, by the pigeonhole principle, a chunk with at most one difference.
   So each chunk is indexed once per value left out, and such pairs always share a key.
3. Classes that share a key are compared by signature in blocks. Those near enough form families.
4. Within a family the full sets are compared exactly, again in blocks.

No step lists the pairs of a group: each block returns a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import stored
from fusewatch.llm.components import components
from fusewatch.llm.wordhash import blocks, mix
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

SHINGLE = 5
#: Values of a signature, at most.
VALUES = 75
#: Share of the pairs just at the threshold that may have no key in common, and that may differ in
#: too many values to be compared in full.
NO_KEY, TOO_FAR = 4e-6, 1e-5
#: Rows of a group that meet in one task.
BLOCK = 512
#: Shingles of a family that one block holds on average, at most.
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(20260302)
_XOR = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_MULTIPLY = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)


class Layout(NamedTuple):
    """How signatures are cut, and in how many values two may differ to be compared in full."""

    chunks: int
    width: int
    far: int

    @property
    def values(self) -> int:
        return self.chunks * self.width


def layout(percent: int) -> Layout:
    """The widest chunks, and so the fewest chance meetings, that find pairs of ``percent`` similarity."""
    same = percent / 100
    for width in range(VALUES, 1, -1):
        missed = 1 - same ** width - width * same ** (width - 1) * (1 - same)
        chunks = next((c for c in range(1, VALUES // width + 1) if missed ** c <= NO_KEY), None)
        if chunks:
            n = chunks * width
            differ = [comb(n, k) * (1 - same) ** k * same ** (n - k) for k in range(n + 1)]
            return Layout(chunks, width, next(far for far in range(n + 1) if sum(differ[far + 1:]) <= TOO_FAR))
    raise ValueError(f"{VALUES} values are too few to find pairs of {percent}% similarity")


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text of fewer than ``size`` words has its whole sequence as one shingle, a text without
    words or NULL has none.
    """
    for _, words in blocks(texts, lower=True):
        runs = words.windows(size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in words.hashes[a:b]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield np.array([whole])
            else:
                yield np.empty(0, np.uint64)


def _signature(shingles: np.ndarray, values: int) -> np.ndarray:
    low = np.full(values, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096].astype(np.uint32)
        np.minimum(low, ((part[:, None] ^ _XOR[:values]) * _MULTIPLY[:values]).min(0), out=low)
    return (mix(low.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch], values: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, high, low, signature = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            count.append(len(s))
            high.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
            low.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
            signature.append(_signature(s, values).tobytes() if len(s) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count, pa.int64()), pa.array(high, pa.int64()),
             pa.array(low, pa.int64()), pa.array(signature, pa.binary())],
            ["doc_id", "n_shingles", "high", "low", "signature"])


def _keys(batches: Iterator[pa.RecordBatch], cut: Layout) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            values = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(-1, cut.values)
            spread = mix(values.astype(np.uint64) + (np.arange(cut.values, dtype=np.uint64) << np.uint64(20)))
            chunks = spread.reshape(len(part), cut.chunks, cut.width)
            left_out = np.arange(cut.values, dtype=np.uint64).reshape(cut.chunks, cut.width)
            keys = mix(chunks.sum(2, dtype=np.uint64)[:, :, None] - chunks + left_out * np.uint64(0x2545F4914F6CDD1D))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)),
                 pa.array(np.repeat(np.asarray(part.column(0)), cut.values))], ["key", "id"])


def in_blocks(rows: DataFrame, key: str, n_blocks: str) -> DataFrame:
    """Deal the rows of every ``key`` into ``n_blocks`` blocks, and each pair of blocks to one task.

    Adds ``task`` and ``side``: 0 for the first block of the pair, 1 for the second. Rows of a
    key with one block are kept once, with side 0. Rows arrive sorted by task.
    """
    block = F.pmod(F.xxhash64("id"), F.col(n_blocks)).cast("int")
    mates = F.transform(F.sequence(F.lit(0), F.col(n_blocks).cast("int") - 1), lambda m: F.struct(
        F.least("_block", m).alias("x"), F.greatest("_block", m).alias("y"),
        (F.col("_block") > m).cast("int").alias("side")))
    return (rows.withColumn("_block", block).withColumn("_m", F.explode(mates))
            .withColumn("task", F.xxhash64(key, "_m.x", "_m.y")).withColumn("side", F.col("_m.side"))
            .drop("_m", "_block").repartition("task").sortWithinPartitions("task"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``task``, given batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        task = np.asarray(batch.column("task"))
        cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(batch)]
        if held and np.asarray(held[-1].column("task"))[-1] != task[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links ``a[i] - b[i]`` (places in ``ids``) thinned to one link per node that joins a tree."""
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
    tops = [top(x) for x in range(len(ids))]
    return ([int(ids[x]) for x, t in enumerate(tops) if t != x], [int(ids[t]) for x, t in enumerate(tops) if t != x])


def _links(found: Iterator[tuple[list[int], list[int]]]) -> Iterator[pa.RecordBatch]:
    a: list[int] = []
    b: list[int] = []
    for x, y in found:
        a += x
        b += y
        if len(a) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _near_signatures(batches: Iterator[pa.RecordBatch], cut: Layout) -> Iterator[pa.RecordBatch]:
    def found():
        for t in runs(batches):
            if len(t) < 2:
                continue
            ids, side = np.asarray(t["id"]), np.asarray(t["side"])
            values = np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint16).reshape(-1, cut.values)
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if side.any() else left
            if not len(left):
                continue
            a, b = [], []
            for at in range(0, len(left), 64):
                far = np.zeros((len(left[at:at + 64]), len(right)), np.uint8)
                for v in range(cut.values):
                    far += values[left[at:at + 64], v][:, None] != values[right, v]
                x, y = np.nonzero(far <= cut.far)
                a.append(left[at + x])
                b.append(right[y])
            yield forest(ids, np.concatenate(a), np.concatenate(b))
    return _links(found())


def _linked_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    def found():
        for t in runs(batches):
            if len(t) < 2:
                continue
            ids, side = np.asarray(t["id"]), np.asarray(t["side"])
            sets = t["shingles"].combine_chunks()
            sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
            sizes = np.diff(np.asarray(sets.offsets))
            values, place = np.unique(np.asarray(sets.flatten()), return_inverse=True)
            owner = np.repeat(np.arange(len(ids)), sizes)
            shared = np.bincount(place, minlength=len(values)) > 1
            column = (np.cumsum(shared) - 1)[place]
            use = shared[place]
            owner, column = owner[use], column[use]
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if side.any() else left
            common = np.zeros((len(left), len(right)), np.float32)
            for at in range(0, int(shared.sum()), 4096):
                i, j = np.searchsorted(column, [at, at + 4096])
                has = np.zeros((len(ids), 4096), np.float32)
                has[owner[i:j], column[i:j] - at] = 1
                common += has[left] @ has[right].T
            union = sizes[left][:, None] + sizes[right] - common
            x, y = np.nonzero(100 * common.astype(np.float64) >= percent * union)
            yield forest(ids, left[x], right[y])
    return _links(found())


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = list(shingle_sets(part.column("text")))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("family"), part.column("n_blocks"), shingles],
                ["id", "family", "n_blocks", "shingles"])


def near_duplicates(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if they share at least ``percent`` of the shingles that either has.
    ``component_id`` is the least ``doc_id`` reachable over links; ``kept`` marks that document.
    NULL, empty and blank texts have no shingles and stand alone. ``doc_id`` must be a unique
    bigint. Extra columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cut = layout(percent)
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        partial(_sketch, values=cut.values),
        "doc_id long, n_shingles long, high long, low long, signature binary"), "sketches")
    one = ["n_shingles", "high", "low"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*one).agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")

    keys = classes.select("id", "signature").mapInArrow(partial(_keys, cut=cut), "key long, id long")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key-counts")
    met = stored(keys.join(shared, "key").withColumn("n_blocks", F.ceil(F.col("n") / BLOCK)), "shared-keys")
    compared = in_blocks(met.join(classes.select("id", "signature"), "id"), "key", "n_blocks")
    families = stored(components(compared.select("id", "signature", "task", "side").mapInArrow(
        partial(_near_signatures, cut=cut), "a long, b long")), "families").toDF("id", "family")

    sizes = (families.join(classes.select("id", "n_shingles"), "id").groupBy("family")
             .agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks")))
    texts = (families.join(sizes, "family").join(docs.withColumnRenamed("doc_id", "id"), "id")
             .select("id", "text", "family", "n_blocks"))
    sets = texts.mapInArrow(_sets, "id long, family long, n_blocks long, shingles array<long>")
    links = in_blocks(sets, "family", "n_blocks").select("id", "shingles", "task", "side").mapInArrow(
        partial(_linked_sets, percent=percent), "a long, b long")
    joined = components(links).toDF("id", "component")

    found = classes.join(joined, "id", "left").select(*one, F.coalesce("component", "id").alias("component"))
    out = sketches.drop("signature").join(found, one, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (component == F.col("doc_id")).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at 85% similarity."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 85)
