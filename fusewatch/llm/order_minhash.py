"""Order MinHash fingerprints, whose likeness follows the edit distance of two texts.

A plain MinHash ignores word order and repeats. Here every k-mer of words carries its occurrence
number, the smallest of them under a hash are selected, put back into text order and hashed as a
tuple. Moving, dropping or repeating a passage therefore changes the signature. Only built-in
functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusewatch.llm.common import stored
from fusewatch.sources.tables import read_table

#: Words per k-mer, and tuples of two k-mers per fingerprint.
KMER, TUPLES = 2, 16
#: Ranges of ids within which neighbours are looked up.
RANGES = 256

# transform(array(x), v -> ...)[0] computes x once and names it v.

#: Hashes of numbered k-mers, in the order of ``sorted``, which holds the places of equal k-mers
#: side by side: the k-th occurrence of a k-mer is hashed with k.
_NUMBERED = """
  transform(array(filter(sequence(0, size({sorted}) - 1),
                         j -> j = 0 or ({sorted}[j] | {mask}) != (get({sorted}, j - 1) | {mask}))), runs ->
    if(size(runs) = size({sorted}),
       transform({sorted}, v -> xxhash64({hashes}[int(v & {mask})], 0)),
       flatten(transform(runs, (b, r) ->
         transform(slice({sorted}, b + 1, coalesce(get(runs, r + 1), size({sorted})) - b),
                   (v, k) -> xxhash64({hashes}[int(v & {mask})], k))))))[0]"""

#: One hex group per tuple: the two numbered k-mers that are least under the tuple's hash, in text
#: order. The numbered k-mers are named first, or every tuple would compute them again. Their hashes
#: are evenly spread, so flipping a tuple's own random bits orders them anew.
_SIGNATURE = """
  transform(array({numbered}), ys -> transform(transform(sequence(1, {tuples}), t -> xxhash64(t)), t ->
    transform(array(transform(ys, y -> y ^ t)), z ->
    transform(array(array_min(z)), a ->
    transform(array(array_min(filter(z, x -> x > a))), b ->
      hex(if(b is null or ({sorted}[int(array_position(z, a)) - 1] & {mask})
                        < ({sorted}[int(array_position(z, b)) - 1] & {mask}),
             xxhash64(a, b), xxhash64(b, a))))[0])[0])[0]))[0]"""


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the fingerprint of ``text`` as column ``name``: ``TUPLES`` hex groups joined by ``-``.

    K-mers are runs of ``KMER`` words, parted by spaces and line feeds. For each tuple, all
    numbered k-mers of the text are hashed anew and the two smallest are kept in text order. A
    text with fewer than ``KMER`` words is one k-mer; an empty text has an empty fingerprint, NULL
    has none. Equal texts have equal fingerprints.
    """
    names = {x: f"_{name}_{x}" for x in ("words", "hashes", "mask", "sorted", "numbered")}
    w = names["words"]
    kmer = f"xxhash64({', '.join(['x'] + [f'get({w}, i + {k})' for k in range(1, KMER)])})"
    steps = {
        "hashes": f"transform(slice({w}, 1, greatest(size({w}) - {KMER - 1}, 1)), (x, i) -> {kmer})",
        # The low bits of a hash make room for its place, so that plain numbers are sorted.
        "mask": "shiftleft(1L, length(bin(size({hashes})))) - 1",
        "sorted": "sort_array(transform({hashes}, (x, i) -> (x & ~{mask}) | i))",
        "numbered": _NUMBERED,
    }
    out = df.withColumn(w, F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "))
    for step, rule in steps.items():
        out = out.withColumn(names[step], F.expr(rule.format(**names) if step != "hashes" else rule))
    signature = F.array_join(F.expr(_SIGNATURE.format(tuples=TUPLES, **names)), "-")
    return out.withColumn(name, F.when(text == "", "").otherwise(signature)).drop(*names.values())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples of two fingerprints, 0 to 1; 1 for two empty ones, 0 if one is."""
    same = F.size(F.filter(F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b")),
                           lambda p: p["a"] == p["b"])) / F.lit(float(TUPLES))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same)


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row takes the first.

    Rows are dealt out by ranges of the key, and each range also gets a copy of the first row of
    the following one, so no task orders the whole table.
    """
    cuts = df.agg(F.percentile_approx(key, [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.lit(0)
    if cuts:
        place = F.size(F.filter(F.array(*(F.lit(c) for c in cuts)), lambda c: c <= F.col(key)))
    rows = df.withColumn("_range", place)
    firsts = rows.groupBy("_range").agg(F.min_by(F.struct(key, *columns), key).alias("_first"))
    turn = Window.orderBy("_range")
    borders = (firsts.select(F.coalesce(F.lag("_range").over(turn), F.max("_range").over(Window.partitionBy()))
                             .alias("_range"), "_first.*").withColumn("_border", F.lit(1)))
    both = rows.withColumn("_border", F.lit(0)).unionByName(borders, allowMissingColumns=True)
    order = Window.partitionBy("_range").orderBy("_border", key)
    for c in columns:
        both = both.withColumn(f"next_{c}", F.lead(c).over(order))
    return both.where("_border = 0").drop("_border", "_range")


def edited(text: Column, after: Column) -> Column:
    """``text`` with its last quarter of code points replaced by the start of ``after``."""
    n = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.left(text, F.length(text) - n), F.left(after, n))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, with likeness to that and to the next document.

    The fingerprints are stored before neighbours are compared, so each is computed once.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(docs, "doc_id", ["text"]).select(
        "doc_id", "text", edited(F.col("text"), F.col("next_text")).alias("edited"))
    marked = with_fingerprint(with_fingerprint(near, F.col("text"), "fingerprint"),
                              F.col("edited"), "edited_fingerprint")
    marked = stored(marked.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                                  F.sha2("edited", 256).alias("edited_sha256"),
                                  "fingerprint", "edited_fingerprint"), "fingerprints")
    return with_next(marked, "doc_id", ["fingerprint"]).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
