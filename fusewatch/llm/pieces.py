"""Exact byte-pair encoding with a SentencePiece model, by backtracking over longest matches.

Merging symbol by symbol costs a priority queue per text. Here a piece of text is encoded from
left to right: an Aho-Corasick automaton gives the longest match at each position, which is tried
first, then shorter ones, and an entry is accepted only if it may follow the one before it. Two
entries may stand side by side if merging their joint text from scratch gives back exactly the
two. Where no entry fits, the position is marked as failed in a bit field and the search steps
back. The accepted sequence is the one that merging would produce.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.bytewords import MARKS
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

SPACE = "▁"
#: Bytes of an id.
WIDTH = 4
MODEL = "piece_bpe_32k.model"
#: Encoded words that a task remembers, in two generations, and judged neighbours; the older words go first.
REMEMBERED = 600_000


class _Words(dict):
    """Ids of words as bytes, ready to be joined; those of a missing word come from ``make``."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        return self.make(word)


class Encoder:
    """Encodes texts with one model: identity normalization, byte fallback, leading space."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self._code(self.library.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.codes = {p: self._code(i) for p, i in self.ids.items()}
        self.end = self._code(self.library.eos_id())
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that span words")
        # The longest entry that begins each start of an entry. A first character may always stand alone.
        self.first: dict[str, str] = {}
        for piece in self.ids:
            for k in range(1, len(piece) + 1):
                start = piece[:k]
                if start not in self.first:
                    self.first[start] = start if k == 1 or start in self.ids else self.first[start[:-1]]
        self.shorter = {p: self.first[p[:-1]] for p in set(self.first.values()) if len(p) > 1}
        self.beside: dict[tuple[str, str], bool] = {}
        # Neighbouring characters in entries. No merge joins any others.
        self.joints = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.remembered = REMEMBERED
        self.words, self.older = _Words(self.word), _Words(self.word)

    @staticmethod
    def _code(i: int) -> bytes:
        return i.to_bytes(WIDTH, "little")

    def merged(self, text: str) -> list[str]:
        """Merge neighbouring symbols, best score and then leftmost first, until none can merge."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(parts) and (joint := parts[i] + parts[j]) in self.scores:
                heapq.heappush(heap, (-self.scores[joint], i, joint))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, joint = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joint:
                continue
            parts[i], parts[j], after[i] = joint, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def _fits(self, left: str, right: str) -> bool:
        if len(self.beside) >= self.remembered:
            self.beside.clear()
        known = self.beside[left, right] = self.merged(left + right) == [left, right]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text without white space runs; unknown characters stand alone."""
        first, shorter, beside, reach, longest = self.first, self.shorter, self.beside, self.automaton.longest_prefix, self.longest
        failed = bytearray(len(text) // 8 + 1)
        found: list[str] = []
        last, at = "", 0
        piece = first.get(text[:reach(text[:longest])]) or text[:1]
        while piece:
            end = at + len(piece)
            fits = not last or beside.get((last, piece))
            if fits is None:
                fits = self._fits(last, piece)
            if fits and not failed[end >> 3] >> (end & 7) & 1:
                found.append(piece)
                last, at = piece, end
                piece = first.get(text[at:at + reach(text[at:at + longest])]) or text[at:at + 1]
                continue
            piece = shorter.get(piece)
            while not piece:
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= len(last)
                piece = shorter.get(last)
                last = found[-1] if found else ""
        return found

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return b"".join([self.codes[p] for p in pieces])
        except KeyError:
            return b"".join([self.codes.get(p) or b"".join([self.bytes[b] for b in p.encode()]) for p in pieces])

    def word(self, text: str) -> bytes:
        """The ids of one word and the space before it. Line feeds never merge, so they part words too."""
        if "\n" in text and "\n" not in self.ids:
            first, *lines = text.split("\n")
            return self.bytes[10].join([self._remember(first, SPACE + first), *(self._remember(SPACE + x, x) for x in lines)])
        return self._remember(text, SPACE + text)

    def _remember(self, key: str, text: str) -> bytes:
        """The ids of ``text``, from memory or new. Marks at its end that never merge with it are encoded apart."""
        known = self.words.get(key)
        if known is not None:
            return known
        known = self.older.get(key)
        if known is None:
            ink = text.rstrip(MARKS)
            marks = text[len(ink):]
            if ink and marks and ink[-1] + marks[0] not in self.joints:
                known = self._remember(key[:-len(marks)], ink) + self._remember(SPACE + marks, marks)
            else:
                known = self._ids(self.split(text))
        if len(self.words) >= self.remembered // 2:
            self.words, self.older = _Words(self.word), self.words
        self.words[key] = known
        return known

    def learn(self, texts: list[str]) -> None:
        """Remember the new words of many texts, encoded by the library in one call. ``packed`` then looks them up."""
        if len(self.words) >= self.remembered // 2:
            self.words, self.older = _Words(self.word), self.words
        new = set().union(*[t.replace(SPACE, " ").split(" ") for t in texts]).difference(self.words, ("",))
        if "\n" not in self.ids:
            # A line feed parts words. After it a word has no space before it, and its ids follow those of space and line feed.
            lines = [w.split("\n") for w in new if "\n" in w]
            new = {w for w in new if "\n" not in w}.union([x[0] for x in lines])
            after = {SPACE + x for line in lines for x in line[1:] if x}
            new = new.union(after).difference(self.words, ("",))
        fresh = list(new.difference(self.older))
        for w in new.difference(fresh):
            self.words[w] = self.older[w]
        found = self.library.encode([w.replace(SPACE, "\n", 1) for w in fresh], out_type=int, num_threads=1)
        for w, ids in zip(fresh, found):
            self.words[w] = array("i", ids[2:] if w[0] == SPACE else ids).tobytes()

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` and the end id."""
        return np.frombuffer(self.packed(text), "<i4").tolist()

    def packed(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as little-endian integers of ``WIDTH`` bytes.

        A run of spaces merges only with itself, after all words: the word takes its last space
        if any piece can use it, and the rest of the run is merged on its own.
        """
        if not text:
            return self.end
        text = text.replace(SPACE, " ")
        known = self.words.__getitem__
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return b"".join(map(known, text.split(" "))) + self.end
        out = []
        for run, w in re.findall("( +)([^ ]*)", " " + text):
            ids = known(w) if w else b""
            alone = not w or ids[:WIDTH] == self.codes.get(SPACE)
            out += [self._ids(self.merged(SPACE * (len(run) - (not alone)))), ids[WIDTH * (alone and bool(w)):]]
        return b"".join(out) + self.end


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _model(folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            yield batch.slice(at, 512)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int) to every row; NULL is an empty text, which has the end id only.

    ``folder`` holds the model file and defaults to the environment variable TOKENIZER_DIR. The
    model, about half a megabyte, travels to the executors with the tasks. A column of ``docs``
    that is already called ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    model, docs = _model(folder), docs.drop(ids)

    def run(batches):
        encoder = _encoder(model)
        for part in _slices(batches):
            found = [encoder.packed(t or "") for t in part.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // WIDTH
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, ids])

    return docs.mapInArrow(run, docs.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(docs: DataFrame, ids: str = "ids", decoded: str = "decoded", folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to every row; NULL decodes to an empty text."""
    ship_package(docs.sparkSession)
    model, docs = _model(folder), docs.drop(decoded)

    def run(batches):
        library = _encoder(model).library
        for part in _slices(batches):
            lists = part.column(ids)
            flat = lists.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum().tolist()
            found = [library.decode(flat[a:b]) if a < b else "" for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                             [*part.schema.names, decoded])

    return docs.mapInArrow(run, docs.withColumn(decoded, F.lit(None).cast("string")).schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = decode(encode(docs).drop("text"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
