"""Quality rules whose thresholds adapt to each language and source.

Each document gets a few text measures. Mergeable KLL quantile sketches of the measures are
built per (lang, source), then merged upwards per language and over everything. A group that is
too small to judge itself borrows the thresholds of its language, or of the whole corpus. A
document fails if a measure lies beyond its group's upper fence. Only built-in functions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import stored, words
from fusewatch.sources.tables import read_table

#: Measure -> the least distance of its fence above the median. It keeps a group of nearly equal
#: documents from rejecting harmless deviations.
MEASURES = {"symbol_rate": 0.25, "repeat_rate": 0.25, "dup_line_rate": 0.3}
#: Interquartile ranges between the upper quartile and the fence.
FENCE = 3.0
#: A group of so many documents sets half of its thresholds itself; the next wider group sets the rest.
HALF_DOCS = 100
SYMBOLS = "[#*$%&|<>]"
#: Bits of a window's number that hold its position: room for more words than an array can have.
POSITION_BITS = 28


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    A NULL text counts as empty. ``n_repeat_words`` counts the words inside three-word windows
    that occur at least twice in the text. Equal windows are found by sorting one number per
    window, made of the window's hash and its position, and are confirmed on the words. If another
    window of the same hash stands beside one, all windows of that hash are compared.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("_words", words(F.col(text)))
           .withColumn("_lines", lines)
           .withColumn("n_words", F.size("_words").cast("long")))
    # One number per window: hash above, position below, so that sorting brings equal windows together.
    out = out.withColumn("_keys", F.sort_array(F.expr(f"""
        transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (x, i) ->
          (xxhash64(x, get(_words, i + 1), get(_words, i + 2)) & {-1 << POSITION_BITS}L) | i)""")))
    near = f"shiftrightunsigned(k ^ coalesce(get(_keys, j {{o}}), ~k), {POSITION_BITS}) = 0"
    place = f"int({{x}} & {(1 << POSITION_BITS) - 1}L)"
    same = f"slice(_words, {place.format(x='k')} + 1, 3) = slice(_words, {place.format(x='{m}')} + 1, 3)"
    before, after = ((near.format(o=o), same.format(m=f"_keys[j {o}]")) for o in ("- 1", "+ 1"))
    out = out.withColumn("_hits", F.sort_array(F.expr(f"""
        transform(filter(_keys, (k, j) -> ({before[0]} and {before[1]}) or ({after[0]} and {after[1]})
                    or (({before[0]} or {after[0]}) and exists(_keys, m ->
                      m != k and shiftrightunsigned(k ^ m, {POSITION_BITS}) = 0 and {same.format(m='m')}))),
                  k -> k & {(1 << POSITION_BITS) - 1}L)""")))
    return (out
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_repeat_words", F.expr(
                "aggregate(_hits, struct(0L as n, -3L as last),"
                " (a, p) -> struct(a.n + least(3L, p - a.last) as n, p as last), a -> a.n)"))
            .drop("_words", "_lines", "_keys", "_hits"))


def _rates(df: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (df.withColumn("symbol_rate", F.col("n_symbols") / n)
            .withColumn("repeat_rate", F.col("n_repeat_words") / n)
            .withColumn("dup_line_rate", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))))


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the upper fence of every measure.

    Fences of few documents are uncertain. So a group's own fence counts by its size, and the fence
    of its language, itself blended with that of all documents, makes up the rest.

    Sketches are built once per (lang, source) with map-side partial sketches; the wider groups
    merge those small sketches and never read the documents again.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]

    def fences(df: DataFrame, suffix: str) -> list:
        out = []
        for m, least in MEASURES.items():
            q = F.kll_sketch_get_quantile_double(m, F.array(*(F.lit(x) for x in (0.25, 0.5, 0.75))))
            out.append(F.greatest(q[2] + FENCE * (q[2] - q[0]), q[1] + least).alias(f"{m}_{suffix}"))
        return out

    a = own.select("lang", "source", F.col("n").alias("n_own"), *fences(own, "own"))
    b = own.groupBy("lang").agg(*merge)
    b = b.select(F.col("lang").alias("_lang"), F.col("n").alias("n_lang"), *fences(b, "lang"))
    c = own.agg(*merge)
    c = c.select(*fences(c, "all"))
    joined = a.join(b, a["lang"].eqNullSafe(b["_lang"]), "left").join(c, F.lit(True), "left")

    def blend(n: str, narrow: F.Column, wide: F.Column) -> F.Column:
        # On a scale of ratios: a wide group of unlike sources can have a fence many times as high.
        return wide * F.pow(narrow / wide, F.col(n) / (F.col(n) + HALF_DOCS))

    return joined.select("lang", "source", *(
        blend("n_own", F.col(f"{m}_own"), blend("n_lang", F.col(f"{m}_lang"), F.col(f"{m}_all"))).alias(f"{m}_max")
        for m in MEASURES))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (fixed floor) and ``kept`` (floor and adaptive fences) to measured rows.

    ``measured`` needs the columns of :func:`measure`, ``lang`` and ``source``, both of which may
    be NULL: NULL forms a group of its own.
    """
    rated = _rates(measured)
    limits = thresholds(rated).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    out = rated.join(limits, rated["lang"].eqNullSafe(limits["_lang"])
                     & rated["source"].eqNullSafe(limits["_source"]), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = reduce(lambda a, b: a & b, (F.col(m) <= F.col(f"{m}_max") for m in MEASURES))
    return (out.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .drop("_lang", "_source"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document: one row per ``doc_id``.

    The measures are stored once, without the texts; sketches and verdicts read that table.
    """
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(measure(docs.select("doc_id", "text", "lang", "source")).drop("text"), "measures")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *MEASURES, *(f"{m}_max" for m in MEASURES))
