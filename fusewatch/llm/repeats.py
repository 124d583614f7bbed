"""Remove passages that repeat across documents, by compacting a de Bruijn graph of words.

Every window of ``SPAN`` words is an edge of the graph. Comparing all edges would shuffle the
corpus many times over, so consecutive windows travel together:

1. Each window names its anchor, the five-word run in it with the least hash. Equal windows have
   equal anchors. Consecutive windows with one anchor form a path, one row each.
2. Anchors seen in only one document cannot repeat. Their paths end here.
3. Equal paths are compacted into one, with its first document and position as source. Where an
   anchor has a single path, all its windows share that source: the path doesn't branch.
4. Where paths branch, the windows of each distinct path are read once at its source coordinates
   and compared one by one.
5. Each document drops the words of windows whose source is an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import stored
from fusewatch.llm.wordhash import blocks, mix
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

SPAN = 13
ANCHOR = 5
_TURNS = SPAN - ANCHOR + 1


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for at, words in blocks(batch.column(1)):
            edges, short = words.windows(SPAN), words.windows(ANCHOR)
            if not len(edges):
                continue
            owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            low, place = short[:len(edges)].copy(), np.arange(len(edges))
            for k in range(1, _TURNS):
                less = short[k:k + len(edges)] < low
                low[less] = short[k:k + len(edges)][less]
                place[less] = np.flatnonzero(less) + k
            whole = np.flatnonzero(owner[:len(edges)] == owner[SPAN - 1:])
            if not len(whole):
                continue
            new = np.r_[True, (np.diff(place[whole]) != 0) | (np.diff(owner[whole]) != 0)]
            start = whole[new]
            size = np.diff(np.r_[np.flatnonzero(new), len(whole)])
            path = mix(edges[start] * np.uint64(0x9E3779B97F4A7C15) + edges[start + size - 1] + size.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(low[start].view(np.int64)), pa.array(path.view(np.int64)),
                 pa.array(ids[at + owner[start]]), pa.array((start - words.first[owner[start]]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], ["anchor", "path", "doc_id", "place", "size"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window hashes of the paths that a document is the source of."""
    for batch in batches:
        ids, listed = np.asarray(batch.column("doc_id")), batch.column("paths")
        for at, words in blocks(batch.column("text")):
            edges, out = words.windows(SPAN), []
            part = listed.slice(at, len(words.first) - 1)
            rows, flat = np.diff(np.asarray(part.offsets)), part.flatten()
            owner = np.repeat(np.arange(len(part)), rows)
            place, size = np.asarray(flat.field("place")), np.asarray(flat.field("size"))
            each = np.repeat(np.arange(len(size)), size)
            turn = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)
            out = edges[words.first[owner[each]] + place[each] + turn]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(flat.field("anchor"))[each]), pa.array(np.asarray(flat.field("path"))[each]),
                 pa.array(turn.astype(np.int32)), pa.array(out.view(np.int64)), pa.array(ids[at + owner[each]])],
                ["anchor", "path", "turn", "edge", "source"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 256):
            part = batch.slice(begin, 256)
            count, removed, kept = [], [], []
            for text, spans in zip(part.column("text"), part.column("spans")):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if spans.is_valid and len(spans):
                    stay = np.ones(len(words), bool)
                    places = np.asarray(spans.values)
                    for k in range(SPAN):
                        stay[places + k] = False
                    gone = len(words) - int(stay.sum())
                    words = compress(words, stay.tolist())
                    count.append(len(stay))
                else:
                    count.append(len(words))
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id, text``).

    A word goes if a window of ``SPAN`` words that covers it also starts in a document with a
    smaller ``doc_id``. Windows are judged on the input. Kept words are joined by one space. NULL
    is an empty text; repeats within one document stay. ``doc_id`` must be a unique bigint.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    paths = docs.mapInArrow(_paths, "anchor long, path long, doc_id long, place int, size int")
    # Stored apart from the joins that follow: a join that shares its stage with an aggregate cannot
    # be split where one anchor holds many rows.
    repeated = stored(paths.groupBy("anchor").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"))
                      .where("x < y").select("anchor"), "anchors")
    seen = stored(paths.join(repeated, "anchor"), "repeated-paths")

    compact = stored(seen.groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "place", "size")).alias("source")), "paths")
    forks = compact.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    sources = (compact.join(forks, "anchor").groupBy(F.col("source.doc_id").alias("doc_id"))
               .agg(F.collect_list(F.struct("anchor", "path", "source.place", "source.size")).alias("paths")))
    edges = stored(docs.join(sources, "doc_id").mapInArrow(
        _edges, "anchor long, path long, turn int, edge long, source long"), "edges")
    first = stored(edges.groupBy("anchor", "edge").agg(F.min("source").alias("low")), "sources")
    forked = (edges.join(first, ["anchor", "edge"]).groupBy("anchor", "path")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "low"))), lambda e: e["low"]).alias("lows")))
    known = stored(compact.join(forked, ["anchor", "path"], "left").select(
        "anchor", "path", F.coalesce("lows", F.array_repeat("source.doc_id", F.col("source.size"))).alias("lows")), "known")

    spans = (seen.join(known, ["anchor", "path"])
             .withColumn("gone", F.expr("filter(transform(lows, (s, i) -> if(s < doc_id, place + i, -1)), p -> p >= 0)"))
             .where("size(gone) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("gone")).alias("spans")))
    spans = stored(spans, "spans")
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string")


def repeat_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what remains of every document."""
    out = without_repeats(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
