"""Find and mask personal data: strict patterns, and a conditional random field for the rest.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers. The
field reads word shapes and neighbouring words and adds what the patterns miss, such as phone
numbers without a country code or addresses written with ``(at)``. It is trained on the small
labelled table below and decoded with Viterbi, many lines at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.crf import Crf
from fusewatch.session import ship_package
from fusewatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labelled sentences, all made up: ``[kind:words]`` marks personal data. Sentences without marks
#: show numbers that are none.
LABELLED = """
Write to [email:anna.berg (at) example.com] before noon.
Contact [email:joe [at] example.org] for the keys.
Mail [email:info(at)example.net] or visit the office.
Send it to [email:sales [at] example.com] today.
My address is [email:kim.lee (at) example.org] since May.
Call [phone:(017) 555-7713] after six.
Phone [phone:555-0134] is out of order.
You can call [phone:(961) 555-6946] at any time.
Tel. [phone:030 5550 1234] or by post.
Ring [phone:020 7946 0958] in London.
My number is [phone:(509) 555-6973] now.
Appelez le [phone:01 99 00 12 34] demain.
Telefon [phone:030 23125 014] ist besetzt.
Phone: [phone:(803) 555-5351] and ask for Ed.
Call [phone:555-0199] or [phone:555-0142] please.
The price rose from 1200 to 1350 in 2021.
Order 9807915762804490 was sent on Monday.
The id 4785380592391139 is free.
An 7536784127813050 le 4845168114407329 is a serial number.
On 2024-05-17 the version 3.11.4 came out.
See pages 120-134 and 555 of volume 12.
token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" was revoked.
Licensed under CC BY-NC 4.0 since 2019.
Licensed under the Apache License, Version 2.0.
This work is licensed under the GNU General Public License, version 3.
The meeting is at 10:30 (room 204) on 12/05/2023.
It cost $1,200.50 for 15 items, or 20% less.
Der Preis stieg 2020 um 15,5 Prozent auf 1.200 Euro.
En 1998 il y avait 1 200 000 habitants.
ISBN 978-3-16-148410-0 is out of print.
Figure 3 (at left) shows 12 cells.
The score was 3-2 (at home) in 2010.
Call 12 people or visit 555 homes.
Row 0x1F4 holds 500 at offset 16.
Chapter (12) and part 34-56 are new.
A 16-bit word holds 65536 values.
Since 1999 about 300-400 birds nest here.
"""
#: Times that the labelled table is passed over in training.
PASSES = 60

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"\[(email|phone):((?:[^\[\]]|\[at\])*)\]")
_HINT = re.compile(r"[0-9@]|[(\[]at[)\]]")
_EDGE = re.compile(r"^[^\w(\[+]+|[^\w)\]]+$")
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and not overlapping within a kind, in order of kind and start.

    Every search is linear in the text: an address is looked up from its ``@``, and runs of
    digits are never entered midway.
    """
    out: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            free = found.end()
            out.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(d := p.lstrip("0") or "0") < 4 and int(d) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def shape(word: str) -> str:
    """``A`` for capitals, ``a`` for other letters, ``9`` for digits with their count, the rest as is."""
    word = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 9)}", word)
    return re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word)


def features(words: list[str]) -> list[list[str]]:
    """Shapes of each word and its neighbours, and the neighbours themselves where they are short words."""
    clean = [_EDGE.sub("", w) for w in words]
    shapes = [shape(w) for w in clean]
    lower = [w.lower() if w.isalpha() else "" for w in clean]
    out = []
    for i, s in enumerate(shapes):
        before, after = shapes[i - 1] if i else "^", shapes[i + 1] if i + 1 < len(shapes) else "$"
        out.append(["=" + s, f"<{before}|{s}", f">{s}|{after}", "-" + (lower[i - 1] if i else "^"),
                    "digits" if "9" in s else "letters" if s in ("a", "A", "Aa") else "marks", "is " + lower[i]])
    return out


def train(labelled: str = LABELLED) -> Crf:
    """Fit the field to lines with ``[kind:words]`` marks."""
    model = Crf(["", "email", "phone"])
    items, truth, lengths = [], [], []
    for line in labelled.strip().splitlines():
        words, labels, at = [], [], 0
        for m in [*_MARK.finditer(line), None]:
            plain = line[at:m.start() if m else len(line)].split()
            words += plain
            labels += [0] * len(plain)
            if m:
                words += m[2].split()
                labels += [model.labels.index(m[1])] * len(m[2].split())
                at = m.end()
        items += features(words)
        truth += labels
        lengths.append(len(words))
    return model.fit(items, np.arange(len(items)), np.array(lengths), np.array(truth), PASSES)


#: What a span found by the field must hold, so that a misjudged word is never masked.
_PROOF = {"email": re.compile(r"\w ?[(\[]at[)\]] ?[\w-]+\.\w"),
          "phone": re.compile(r"^\(?[0-9][0-9 ().-]*[0-9]$")}


def _proven(kind: str, text: str) -> bool:
    return bool(_PROOF[kind].search(text)) and (kind != "phone" or 7 <= sum(c.isdigit() for c in text) <= 12)


def field_spans(model: Crf, texts: list[str]) -> list[list[Span]]:
    """Personal data found by the field. Lines with neither digit nor ``@`` nor ``(at)`` hold none."""
    out: list[list[Span]] = [[] for _ in texts]
    lines, items, lengths = [], [], []
    for i, text in enumerate(texts):
        done = 0
        while m := _HINT.search(text, done):
            start = text.rfind("\n", done, m.start()) + 1 or done
            done = text.find("\n", m.end()) + 1 or len(text)
            words = [w.span() for w in _WORD.finditer(text, start, done)]
            lines.append((i, words))
            items += features([text[a:b] for a, b in words])
            lengths.append(len(words))
    if not lines:
        return out
    labels = model.best(model.scores(items), np.array(lengths)).tolist()
    at = 0
    for i, words in lines:
        mine = labels[at:at + len(words)]
        at += len(words)
        k = 0
        while k < len(words):
            last = k
            if mine[k]:
                while last + 1 < len(words) and mine[last + 1] == mine[k]:
                    last += 1
                start, end = words[k][0], words[last][1]
                found = texts[i][start:end]
                left = len(found) - len(re.sub(r"^[^\w(\[+]+", "", found))
                found = re.sub(r"[^\w)\]]+$", "", found[left:])
                if _proven(model.labels[mine[k]], found):
                    out[i].append((model.labels[mine[k]], start + left, start + left + len(found)))
            k = last + 1
    return out


def find(docs: DataFrame, text: str = "text", spans: str = "personal") -> DataFrame:
    """Add ``spans``: an array of ``(kind, start, end, base)`` in code points, ``end`` exclusive.

    ``base`` marks what the patterns found. A span of the field that touches one of those is
    dropped. NULL is an empty text, which has no spans. A column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    model, docs = docs.sparkSession.sparkContext.broadcast(train()), docs.drop(spans)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                texts = [t or "" for t in part.column(text).to_pylist()]
                found = []
                for t, more in zip(texts, field_spans(model.value, texts)):
                    base = pattern_spans(t)
                    more = [s for s in more if not any(s[1] < b[2] and b[1] < s[2] for b in base)]
                    found.append([(*s, True) for s in base] + [(*s, False) for s in more])
                rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in x] for x in found]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], [*part.schema.names, spans])

    filled = docs.withColumn(spans, F.lit(None).cast("array<struct<kind:string,start:int,end:int,base:boolean>>"))
    return docs.mapInArrow(run, filled.schema)


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` by ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``.

    Where spans overlap, the first and then the longest is masked and the others' remainder with it.
    """
    found = find(docs, text, "_personal")
    ordered = F.array_sort(F.transform("_personal", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(
        ordered, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.when(-s["end"] <= a["at"], a).otherwise(F.struct(
            F.concat(a["done"], F.substring(F.col(text), a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))),
                     F.when(s["start"] >= a["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")).alias("done"),
            (-s["end"]).alias("at"))),
        lambda a: F.concat(a["done"], F.substring(F.col(text), a["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("_personal") > 0, masked).otherwise(F.col(text))).drop("_personal")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = find(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("personal", lambda s: s["base"])

    def counted(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        order = F.array(*(F.lit(k) for k in KINDS))
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("k"), s["start"].alias("s"), s["end"].alias("e"), s["kind"].alias("n"))))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["n"], s["s"], s["e"])), ",")

    return found.select(
        "doc_id", *(counted(k) for k in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
