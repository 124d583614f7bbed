"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizations of a text cover the same bytes. Where tokens of both end at one byte, the text is
cut into groups; within a group, all tokens of one tokenizer are linked with all of the other.

No token of either reaches over certain places, such as that between a word and the space after it. So
a text is cut there into units, each is encoded and aligned once, and a text's groups are those of its
units side by side. Groups are found for many units at once: with the tokens of both sorted by start, a
group begins wherever a start reaches the greatest end so far.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm import pieces
from fusewatch.llm.bytewords import MARKS, model_file, word_encoder
from fusewatch.llm.common import stored
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

#: Texts aligned at once.
ROWS = 128
#: Tokens and links of the units that a task remembers.
REMEMBERED = 2_500_000
#: New units that are encoded as one text.
JOINED = 128
#: At most so many pairs are joined by broadcast. See ``pair_counts``.
FREQUENT = 20_000
_SHIFT = 32


#: White space and ink as the first tokenizer tells them apart, and letters that are never one word with a mark after them.
_GAP, _INK, _LETTER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]", r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]"
#: A unit that others can follow, whatever they begin with.
_START = " a"


class Tokens:
    """The tokens of both tokenizers: their bytes, and their ids as text before each mark."""

    def __init__(self, a_model: bytes, b_model: bytes) -> None:
        words = word_encoder(a_model, plain=True)
        self.a, self.b = words.direct, sentencepiece.SentencePieceProcessor(model_proto=b_model)
        size = self.a.get_vocab_size()
        # Byte-level vocabularies show printable bytes as themselves and the others from U+0100 on.
        shown = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or 174 <= c]
        hidden = [c for c in range(256) if c not in set(shown)]
        value = {chr(c): c for c in shown} | {chr(256 + k): c for k, c in enumerate(hidden)}
        self.a_bytes = [bytes(value[c] for c in self.a.id_to_token(i)) for i in range(size)]
        entries = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(pieces.SPACE, " ").encode()
                        for i, p in enumerate(entries)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        self.texts = np.array([f"{i}{mark}" for mark in ("", ",", "|", ";") for i in range(max(size, len(self.b_bytes)))], object)
        self.marks = len(self.texts) // 4
        self.unit = self._unit([p.replace(pieces.SPACE, " ") for i, p in enumerate(entries) if not self.b.is_byte(i)]) if words.by_word else None

    @staticmethod
    def _unit(entries: list[str]) -> re.Pattern | None:
        """What a unit looks like: white space or marks, and the ink after them. None if an entry reaches over a space."""
        joints = {p[k:k + 2] for p in entries for k in range(len(p) - 1)}
        # White space that the second tokenizer joins to ink before it doesn't begin a unit.
        joined = {y for x, y in joints if y.isspace() and not x.isspace()}
        if " " in joined:
            return None
        marks = "".join(m for m in MARKS if not any(y == m and x.isalpha() for x, y in joints))
        mark = f"[{re.escape(marks)}]" if marks else "(?!)"
        more = f"(?:[{re.escape(''.join(joined))}]{_GAP}*{_INK}*)*" if joined else ""
        return re.compile(f"{_GAP}*(?:{mark})*{_LETTER}*(?:(?!{mark}){_INK}+)?{more}")

    def cut(self, text: str | None) -> list[str]:
        """The units of a text after a space."""
        if not text:
            return []
        return self.unit.findall(" " + text)[:-1] if self.unit else [" " + text]

    def _joined(self, units: list[str], most: int) -> Iterator[list[str]]:
        """Units that give a text in which each has the tokens that it has anywhere."""
        row: list[str] = []
        for unit in units:
            if self.unit and (not row or unit[0] in MARKS):
                row.append(_START)
            row.append(unit)
            if not self.unit or len(row) >= most or unit[-1].isspace():
                yield row
                row = []
        if row:
            yield row

    def encode(self, units: list[str], most: int = JOINED) -> tuple[list[str], list[np.ndarray]]:
        """Units with the ids of both tokenizers and how many each unit has, without units that one doesn't give back."""
        rows = list(self._joined(units, most))
        texts = ["".join(row) for row in rows]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], out_type=int, num_threads=1)
        same = [t.encode() == b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y))
                for t, x, y in zip(texts, a, b)]
        found = list(chain.from_iterable(compress(rows, same)))
        ends = np.cumsum(np.fromiter((len(u.encode()) for u in found), np.int64, len(found)))
        out = []
        for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            flat = np.fromiter(chain.from_iterable(compress(ids, same)), np.int64)
            out += [flat, np.diff(np.searchsorted(np.cumsum(sizes[flat]), ends, "right"), prepend=0)]
        if most > 1 and not all(same):
            again, more = self.encode([u for row, s in zip(rows, same) if not s for u in row], 1)
            found, out = found + again, [np.concatenate(x) for x in zip(out, more)]
        return found, out


@cache
def _tokens(a_model: bytes, b_model: bytes) -> Tokens:
    return Tokens(a_model, b_model)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, from 0: a group is a run of intervals that overlap, seen from left to right."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reach[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def _align(tokens: Tokens, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple:
    """Of each unit: how many groups it has, the groups as text, where its links end, and its distinct links with how often each occurs."""
    ends = [np.cumsum(sizes[x]) for sizes, x in ((tokens.a_sizes, a), (tokens.b_sizes, b))]
    starts = [e - sizes[x] for e, sizes, x in zip(ends, (tokens.a_sizes, tokens.b_sizes), (a, b))]
    groups = coalesce(np.concatenate(starts), np.concatenate(ends))
    group_a, group_b = groups[:len(a)], groups[len(a):]
    n = int(groups.max(initial=-1)) + 1
    doc = np.zeros(n, np.int64)
    doc[group_a] = np.repeat(np.arange(len(n_a)), n_a)

    # Equal tokens of a group are counted first: a long run of one character has few distinct ones.
    (key_a, times_a), (key_b, times_b) = (np.unique(g << _SHIFT | x, return_counts=True)
                                          for g, x in ((group_a, a), (group_b, b)))
    of_a, of_b = key_a >> _SHIFT, key_b >> _SHIFT
    first, many = np.searchsorted(of_b, np.arange(n)), np.bincount(of_b, minlength=n)
    left = np.repeat(np.arange(len(key_a)), many[of_a])
    right = np.arange(len(left)) - np.repeat(np.cumsum(many[of_a]) - many[of_a] - first[of_a], many[of_a])
    low, wide = (1 << _SHIFT) - 1, len(tokens.b_bytes)
    links = (doc[of_a[left]] * len(tokens.a_bytes) + (key_a[left] & low)) * wide + (key_b[right] & low)
    order = np.argsort(links, kind="stable")
    links, times = links[order], (times_a[left] * times_b[right])[order]
    new = np.flatnonzero(np.diff(links, prepend=-1))
    times = np.add.reduceat(times, new) if len(new) else times
    links = links[new]
    owner, links = np.divmod(links, len(tokens.a_bytes) * wide)
    many = np.bincount(owner, minlength=len(n_a))

    # All tokens by group, those of a before those of b, each followed by the mark that comes next.
    kind = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((kind, groups))
    group, kind = groups[order], kind[order]
    mark = np.ones(len(order), np.int64)
    if len(order):
        mark[:-1] = np.where(group[1:] != group[:-1], 3, np.where(kind[1:] != kind[:-1], 2, 1))
    at = np.cumsum(n_a + n_b)
    mark[at[n_a > 0] - 1] = 0
    shown = tokens.texts[mark * tokens.marks + np.concatenate([a, b])[order]].tolist()
    groups_of = ["".join(shown[e - m:e]) for e, m in zip(at.tolist(), (n_a + n_b).tolist())]
    return np.bincount(doc, minlength=len(n_a)), groups_of, many, links, times


def _put(store: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """``store`` with ``new`` from place ``at`` on, twice as long if it was full."""
    if at + len(new) > len(store):
        store = np.concatenate([store[:at], np.zeros(at + 2 * len(new), np.int64)])
    store[at:at + len(new)] = new
    return store


def _ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many`` places from each ``first`` on."""
    return np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)


class Aligner:
    """Aligns texts by their units, and remembers those of earlier texts."""

    def __init__(self, tokens: Tokens) -> None:
        self.tokens = tokens
        # Place 0 is for units that a tokenizer doesn't give back.
        self.places: dict[str, int] = {}
        self.groups = [""]
        #: By place: tokens of both, groups, links, distinct links, the first of them, and if a later text had the unit too.
        self.counts = [np.zeros(1, np.int64) for _ in range(7)]
        self.links, self.times, self.used, self.size = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0

    def _learn(self, units: list[str]) -> None:
        found, (a, n_a, b, n_b) = self.tokens.encode(units)
        n_groups, groups, many, links, times = _align(self.tokens, a, n_a, b, n_b)
        ends = np.cumsum(many)
        sums = np.diff(np.append(0, np.cumsum(times))[ends], prepend=0)
        at = len(self.groups)
        self.places.update(dict.fromkeys(units, 0))
        self.places.update(zip(found, range(at, at + len(found))))
        self.groups += groups
        new = (n_a, n_b, n_groups, sums, many, self.used + ends - many, np.zeros(len(found), np.int64))
        self.counts = [_put(x, at, y) for x, y in zip(self.counts, new)]
        self.links, self.times = _put(self.links, self.used, links), _put(self.times, self.used, times)
        self.used += len(links)
        self.size += len(a) + len(b) + len(links) + len(units)

    def _forget(self) -> None:
        """Keep only units that came again in a later text, or none if those are too many."""
        n_a, n_b, _, _, many, first, again = self.counts
        kept = {u: k for u, k in self.places.items() if k and again[k]}
        old = np.fromiter(kept.values(), np.int64, len(kept))
        size = int((n_a + n_b + many)[old].sum()) + len(old)
        if size > REMEMBERED // 2:
            self.__init__(self.tokens)
            return
        rows = _ranges(first[old], many[old])
        self.links, self.times, self.used, self.size = self.links[rows], self.times[rows], len(rows), size
        old = np.append(0, old)
        self.places, self.groups = dict(zip(kept, range(1, len(old)))), [self.groups[k] for k in old.tolist()]
        self.counts = [x[old] for x in self.counts]
        self.counts[5], self.counts[6] = np.cumsum(self.counts[4]) - self.counts[4], np.zeros(len(old), np.int64)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Digest columns of each text, and its distinct links with how often each occurs."""
        if self.size > REMEMBERED:
            self._forget()
        parts = [self.tokens.cut(t) for t in texts]
        known = len(self.groups)
        new = set().union(*parts).difference(self.places)
        if new:
            self._learn(list(new))
        places = [list(map(self.places.__getitem__, p)) for p in parts]
        places = [[] if 0 in p else p for p in places]
        flat = np.fromiter(chain.from_iterable(places), np.int64)
        self.counts[6][flat[flat < known]] = 1
        ends = np.cumsum([0, *map(len, places)])
        n_a, n_b, n_groups, n_links = (np.diff(np.append(0, np.cumsum(x[flat]))[ends]) for x in self.counts[:4])
        digests = [hashlib.sha256(";".join(map(self.groups.__getitem__, p)).encode()).hexdigest() if p else "" for p in places]

        many, first = (x[flat] for x in self.counts[4:6])
        rows = _ranges(first, many)
        wide = len(self.tokens.a_bytes) * len(self.tokens.b_bytes)
        every = np.repeat(np.repeat(np.arange(len(texts)), np.diff(ends)) * wide, many) + self.links[rows]
        more = np.flatnonzero(self.times[rows] > 1)
        several, extra = every[more], self.times[rows[more]] - 1
        every.sort()
        at = np.flatnonzero(np.diff(every, prepend=-1))
        links, times = every[at], np.diff(at, append=len(every))
        np.add.at(times, np.searchsorted(links, several), extra)
        owner, links = np.divmod(links, wide)
        cuts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        return [*map(pa.array, (n_a, n_b, n_groups, n_links, digests)),
                pa.ListArray.from_arrays(cuts, pa.array(links)), pa.ListArray.from_arrays(cuts, pa.array(times))]


@cache
def _aligner(a_model: bytes, b_model: bytes) -> Aligner:
    """One per Python worker, so that tasks share what it remembers."""
    return Aligner(_tokens(a_model, b_model))


COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """Add the alignment of every text: token, group and link counts, a digest, ``pairs`` and ``times``.

    A pair is ``id of the first tokenizer * vocabulary size of the second + id of the second``, and
    ``times`` tells how many links of the text have it. Texts that are NULL or empty, or that a
    tokenizer doesn't give back unchanged, have no tokens. ``folder`` holds the tokenizer files and
    defaults to the environment variable TOKENIZER_DIR. Columns of ``docs`` with these names are replaced.
    """
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    docs = docs.drop(*names)
    a_model, b_model = model_file(folder), model_file(folder, pieces.MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_model, b_model)
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, len(b), ROWS)):
            found = aligner.align(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *names])

    added = [F.lit(None).cast(c.split(" ", 1)[1]).alias(c.split()[0]) for c in COLUMNS.split(", ")]
    return docs.mapInArrow(run, docs.select("*", *added).schema)


def pair_counts(pairs: DataFrame, vocabulary: int) -> DataFrame:
    """``pair, n, best`` from one row per text and pair: how many texts have it, and if no pair of its first token has more."""
    counts = stored(pairs.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    token = F.floor(F.col("pair") / vocabulary).alias("token")
    most = counts.groupBy(token).agg(F.max("n").alias("most"))
    return counts.withColumn("token", token).join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def scored(aligned: DataFrame, vocabulary: int, key: str = "row") -> DataFrame:
    """``key, n_best, count_sum`` for the texts of ``aligned`` (``key, pairs, times``) that have links.

    A pair that many texts share would fill one task of a join. But few pairs can be that frequent:
    at most ``FREQUENT`` of them occur in more than a ``FREQUENT``-th of all rows each. Those are
    broadcast, and only the rows of rare pairs are shuffled.
    """
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        key, F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = stored(pair_counts(links, vocabulary), "pairs")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > rows / FREQUENT
    known = links.join(F.broadcast(counts.where(frequent)), "pair", "left")

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy(key).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    rare = known.where("n is null").drop("n", "best").join(counts.where(~frequent), "pair")
    return totals(known.where("n is not null")).unionByName(totals(rare)).groupBy(key).agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = align(docs).drop("text")
    aligned = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    sums = scored(aligned, sentencepiece.SentencePieceProcessor(model_proto=model_file(name=pieces.MODEL)).get_piece_size())
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
