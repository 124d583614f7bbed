"""Language identification word by word, for texts that may switch languages.

A conditional random field labels every word from its affixes, letter n-grams and the word itself,
with learned weights for staying in a language or switching. Forward-backward gives each word's
language probabilities; a document's language is the one with the largest expected share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusewatch.llm.common import let
from fusewatch.llm.crf import Crf
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

UNKNOWN = "und"
#: Bounds of the training sample: documents per language, and words taken from each.
SAMPLE_DOCS, SAMPLE_WORDS = 400, 150
#: Words that are taken from one place of a text.
SPAN = 15
#: Words whose scores a task remembers; when full, it starts afresh.
REMEMBERED = 1_000_000
_OTHER = re.compile(r"[\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word's features: itself, its affixes and its letter n-grams. No letters, no features."""
    w = word.lower()
    if not w.isalpha():
        w = "".join(filter(str.isalpha, _OTHER.sub("", w)))
        if not w:
            return []
    w = f"^{w}$"
    return [w, w[:3], w[:4], w[-3:], w[-4:], *[w[i:i + 3] for i in range(1, len(w) - 3)]]


def train(rows: list[tuple[str, str]], seed: int = 7) -> Crf:
    """Fit the field to ``(text, language)`` rows.

    Sequences for training are made by joining short spans of different documents, so that the
    field sees words of several languages side by side and learns how rarely to switch.
    """
    model = Crf(sorted({language for _, language in rows}))
    draw = np.random.default_rng(seed)
    spans = []
    for text, language in rows:
        words, at = text.split(), 0
        while at < len(words):
            size = int(draw.integers(5, 40))
            spans.append((words[at:at + size], model.labels.index(language)))
            at += size
    spans = [spans[i] for i in draw.permutation(len(spans))]
    if not spans:
        return model
    words = [w for s, _ in spans for w in s]
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    sizes = np.array([len(s) for s, _ in spans])
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), 4))
    return model.fit([word_features(w) for w in known], np.array([known[w] for w in words]), lengths,
                     np.repeat([label for _, label in spans], sizes))


def sample(docs: DataFrame) -> list[tuple[str, str]]:
    """A bounded training sample of labelled documents: ``SAMPLE_DOCS`` per language, chosen by hash.

    A hash limit per language, from its count, lets about four times that many documents through
    to be ranked, so the ranked rows do not grow with the table. Longer texts give spans from all
    over the text, also chosen by hash.
    """
    labelled = docs.where("lang is not null and text is not null")
    limits = [(F.lit(r[0]), F.lit(4 * SAMPLE_DOCS / r[1]))
              for r in labelled.groupBy("lang").agg(F.count("*")).orderBy("lang").collect()]
    if not limits:
        return []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))

    def spans(words: Column) -> Column:
        places = F.transform(F.sequence(F.lit(0), F.ceil(F.size(words) / SPAN).cast("int") - 1),
                             lambda i: F.struct(F.xxhash64("doc_id", i).alias("draw"), i.alias("i")))
        chosen = F.sort_array(F.slice(F.sort_array(places), 1, SAMPLE_WORDS // SPAN)["i"])
        return F.array_join(F.flatten(F.transform(chosen, lambda i: F.slice(words, i * SPAN + 1, SPAN))), " ")

    few = labelled.where(draw < F.create_map(*(x for pair in limits for x in pair))[F.col("lang")]).select(
        "doc_id", "lang", draw.alias("draw"), let(F.split("text", r"\s+"), spans).alias("taken"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "taken"))
    rows = few.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCS).select("doc_id", "taken", "lang").collect()
    return [(text, language) for _, text, language in sorted(rows)]


def identify(docs: DataFrame, model: Crf) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the predicted language's expected share of the words with letters. Texts that
    are NULL or have no letter are ``und`` with score 0. Only the text is looked at.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.zeros((1024, len(model.labels)), np.float32)
        letters = np.zeros(1024, bool)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                listed = [(t or "").split() for t in part.column(1).to_pylist()]
                lengths = np.array([len(x) for x in listed])
                if len(known) > REMEMBERED:
                    known.clear()
                new = list({w for x in listed for w in x if w not in known})
                if len(known) + len(new) > len(scores):
                    more = 2 * (len(known) + len(new))
                    scores = np.resize(scores, (more, scores.shape[1]))
                    letters = np.resize(letters, more)
                for begin in range(0, len(new), 4096):
                    some = new[begin:begin + 4096]
                    items, first = [word_features(w) for w in some], len(known)
                    scores[first:first + len(some)] = model.scores(items)
                    letters[first:first + len(some)] = [bool(x) for x in items]
                    known.update(zip(some, range(first, first + len(some))))
                places: list[int] = []
                for x in listed:
                    places += map(known.__getitem__, x)
                flat = np.array(places, np.int64)
                share = np.zeros((len(listed), len(model.labels)))
                if len(flat):
                    given, _ = model.marginals(scores[flat], lengths)
                    given = given * letters[flat][:, None]
                    full = np.flatnonzero(lengths)
                    share[full] = np.add.reduceat(given, (np.cumsum(lengths) - lengths)[full], axis=0)
                total = share.sum(1)
                best = share.argmax(1)
                sure = np.where(total > 0, share.max(1) / np.maximum(total, 1e-9), 0.0)
                names = [model.labels[b] if n > 0 else UNKNOWN for b, n in zip(best.tolist(), total.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(np.minimum(sure, 1.0), pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    if not model.labels:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, chosen by id hash, never trains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    out = identify(docs, train(sample(docs.where(~held_out))))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
