"""Ordered scans over keyed series that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` sends a whole key to one task, so a site
holding a third of all rows would hold a third of the job.  These operators
cut each key's series into *chunks* that follow the order (a time bucket, or
a range of a unique id), scan every chunk locally with a window partitioned
by ``(key, chunk)``, and then carry state across chunk boundaries with a
small per-chunk summary table:

1. one shuffle of the rows by ``(key, chunk)`` and a local window scan, whose
   result is checkpointed once so that no later branch repeats it;
2. a per-chunk summary, aggregated partially in every task before its shuffle;
3. an exclusive prefix over the summary, ordered by chunk within a key (the
   summary has one row per chunk, so even a hot key is small here);
4. a join of the prefix back on ``(key, chunk)``: a broadcast when adaptive
   execution sees the summary is small, otherwise a sort-merge join on a key
   that no site can skew.

A chunk of an id range holds at most ``width`` rows.  Time chunks are cut at
quantiles of each busy key's own times (``balanced_cuts``), so a burst is split
and a quiet key stays whole, or all have one width derived from the densest key
(``chunk_seconds_for``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fusewatch.session import cut_lineage

CHUNK = "_chunk"
UNBOUNDED = Window.unboundedPreceding

# Rows a chunk should hold on average for the densest key, and the widest chunk allowed.
TARGET_CHUNK_ROWS = 1_000_000
MAX_CHUNK_SECONDS = 7 * 24 * 3600
# A key is cut into at most this many chunks.
CUT_GRID = 1024
# Cut times of this many keys (8 kB each at most) may be broadcast.
MAX_BROADCAST_KEYS = 4096


def time_chunk(ts: Column, seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-wide buckets since the epoch."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.floor(micros / F.lit(int(seconds) * 1_000_000)).cast("bigint")


def cut_chunk(ts: Column, cuts: Column) -> Column:
    """Number of the sorted ``cuts`` (microseconds) at or before ``ts``, by binary search; 0 if there are none."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(CUT_GRID.bit_length()))))
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cuts, at + step - 1) <= micros, at + step).otherwise(at)).cast("bigint")


def balanced_cuts(times: DataFrame, keys: Sequence[str], ts: str, target_rows: int | None = None) -> DataFrame:
    """Cut times ``_cuts`` of every key with more than ``target_rows`` rows; other keys have no row.

    The cuts are quantiles of the key's own times from mergeable sketches.  They leave about
    ``target_rows`` rows between them, or a ``CUT_GRID``-th of the key if that is more.
    """
    target = target_rows or TARGET_CHUNK_ROWS
    ranks = F.array(*(F.lit(i / CUT_GRID) for i in range(1, CUT_GRID)))
    pieces = F.least(F.ceil(F.col("_n") / F.lit(target)), F.lit(CUT_GRID))
    return (times.groupBy(*keys).agg(
                F.count("*").alias("_n"),
                F.kll_sketch_agg_bigint(F.unix_micros(F.col(ts).cast("timestamp")), F.lit(4 * CUT_GRID)).alias("_s"))
            .where(F.col("_n") > target)
            .withColumn("_grid", F.kll_sketch_get_quantile_bigint("_s", ranks))
            .select(*keys, F.array_distinct(F.filter(
                "_grid", lambda _, i: (i + 1) * pieces % CUT_GRID < pieces)).alias("_cuts")))


def with_chunks(rows: DataFrame, keys: Sequence[str], ts: str, chunks: int | DataFrame) -> DataFrame:
    """Add the chunk of every row: ``chunks`` is a width in seconds or the result of ``balanced_cuts``.

    Cuts are broadcast only if few keys have them; otherwise Spark chooses the join.
    """
    if isinstance(chunks, int):
        return rows.withColumn(CHUNK, time_chunk(F.col(ts), chunks))
    cuts = cut_lineage(chunks)
    busy = cuts.limit(MAX_BROADCAST_KEYS + 1).count()
    if not busy:
        return rows.withColumn(CHUNK, F.lit(0).cast("bigint"))
    joined = rows.join(F.broadcast(cuts) if busy <= MAX_BROADCAST_KEYS else cuts, list(keys), "left")
    return joined.withColumn(CHUNK, cut_chunk(F.col(ts), F.col("_cuts"))).drop("_cuts")


def id_chunk(ident: Column, width: int) -> Column:
    """Chunk number of a unique integer id: at most ``width`` ids per chunk."""
    return F.floor(ident / F.lit(int(width))).cast("bigint")


def _part(keys: Sequence[str], *extra: str) -> list[Column]:
    return [F.col(k) for k in keys] + [F.col(e) for e in extra]


def chunk_window(keys: Sequence[str], order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(*_part(keys, CHUNK)).orderBy(*order)


def summary_window(keys: Sequence[str]) -> Window:
    if keys:
        return Window.partitionBy(*_part(keys)).orderBy(CHUNK)
    return Window.orderBy(CHUNK)


def join_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-chunk carried state to the rows of each chunk."""
    return rows.join(carry, on=[*keys, CHUNK], how="left")


def asof_latest(events: DataFrame, readings: DataFrame, keys: Sequence[str],
                chunks: int | DataFrame, event_ts: str = "ts", reading_ts: str = "ts",
                event_tie: Sequence[str] = ("offset", "partition"),
                reading_tie: str = "reading_id", reading_cols: Sequence[str] = (),
                identity: Sequence[str] = (), out: str = "reading",
                score: Callable[[Column, Column], Column] | None = None,
                score_inputs: tuple[Sequence[str], Sequence[str]] | None = None,
                rank: Sequence[str] = ()) -> DataFrame:
    """Backward as-of join: each event gets the latest reading at or before it.

    Readings and events of the same keys are merged in ``(ts, side, tie)``
    order with readings first, so a reading at an event's exact time counts;
    among readings the greatest ``(ts, reading_tie)`` wins.  Every event is
    kept, with a NULL ``out`` struct if no reading precedes it.  When
    ``identity`` is given, exact copies of an event (equal identity columns,
    hence equal time) are dropped in the same scan.

    With ``score(event, reading)`` the same scan also yields ``_score`` and
    ``_prev_score``: the score of the event and of the key's previous event
    in ``(ts, tie)`` order, each with its own attached reading.  Inside a
    chunk an event and its predecessor share the reading carried into the
    chunk, so both resolve with one join; across chunks the last event of
    each chunk is resolved on the small summary table.

    With ``rank`` the reading at or before an event with the greatest rank
    wins instead of the last one, e.g. the latest captured among those received
    so far.  It can't be combined with ``score``.

    ``chunks`` is a width in seconds or the result of ``balanced_cuts``.  The scan stores whole
    events, so callers join long texts back afterwards.
    """
    if rank and score is not None:
        raise ValueError("rank and score cannot be combined")
    ev_cols = events.columns
    r_struct = F.struct(*[F.col(c).alias(f"rank_{c}") for c in rank], F.col(reading_ts).alias("reading_ts"),
                        *[F.col(c) for c in (reading_tie, *reading_cols)])
    ev = events.select(*_part(keys), F.col(event_ts).alias("_t"), F.lit(1).alias("_side"),
                       *[F.col(c).cast("bigint").alias(f"_tie{i}") for i, c in enumerate(event_tie)],
                       F.struct(*[F.col(c) for c in ev_cols]).alias("_e"))
    rd = readings.select(*_part(keys), F.col(reading_ts).alias("_t"), F.lit(0).alias("_side"),
                         F.col(reading_tie).cast("bigint").alias("_tie0"), r_struct.alias("_r"))
    merged = with_chunks(ev.unionByName(rd, allowMissingColumns=True), keys, "_t", chunks)
    order = [F.col("_t"), F.col("_side")] + [F.col(f"_tie{i}") for i in range(len(event_tie))]
    w = chunk_window(keys, order)
    is_event = F.col("_side") == 1
    def best(c: str) -> Column:
        return F.max(c) if rank else F.last(c, ignorenulls=True)

    scanned = merged.withColumn("_lr", best("_r").over(w.rowsBetween(UNBOUNDED, 0)))
    if identity:
        ident = F.struct(*[F.col("_e." + c) for c in identity])
        scanned = scanned.withColumn("_dup", F.coalesce(F.lag(ident).over(w) == ident, F.lit(False)))
    def slim(struct_col: str, fields: Sequence[str] | None) -> Column:
        if not fields:
            return F.col(struct_col)
        whole = F.col(struct_col)
        return F.when(whole.isNotNull(), F.struct(*[whole[f].alias(f) for f in fields]))

    ev_fields, rd_fields = score_inputs if score_inputs else (None, None)
    if score is not None:
        mine = F.when(is_event, F.struct(slim("_e", ev_fields).alias("e"), slim("_lr", rd_fields).alias("r")))
        scanned = scanned.withColumn(
            "_pe", F.last(mine, ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1)))
    scanned = cut_lineage(scanned.drop("_r"))

    aggs = [F.max_by("_lr", F.struct(*order)).alias("_cl")]
    if score is not None:
        aggs.append(F.max_by(F.when(is_event, F.struct(slim("_e", ev_fields).alias("e"),
                                                        slim("_lr", rd_fields).alias("r"))),
                             F.when(is_event, F.struct(*order))).alias("_le"))
    summary = scanned.groupBy(*_part(keys, CHUNK)).agg(*aggs)
    sw = summary_window(keys)
    carry = summary.withColumn(
        "_carry", best("_cl").over(sw.rowsBetween(UNBOUNDED, -1)))
    if score is not None:
        last_score = score(F.col("_le.e"), F.coalesce(F.col("_le.r"), slim("_carry", rd_fields)))
        carry = (carry.withColumn("_lf", F.when(F.col("_le").isNotNull(), last_score))
                 .withColumn("_pf", F.last("_lf", ignorenulls=True).over(sw.rowsBetween(UNBOUNDED, -1))))
    carry = carry.select(*_part(keys, CHUNK), "_carry", *(["_pf"] if score is not None else []))

    kept = scanned.where(is_event)
    if identity:
        kept = kept.where(~F.col("_dup"))
    joined = join_carry(kept, carry, keys)
    resolved = (F.greatest if rank else F.coalesce)(F.col("_lr"), F.col("_carry"))
    cols = [*[F.col("_e." + c).alias(c) for c in ev_cols], F.col(CHUNK), resolved.alias(out)]
    if score is not None:
        prev = F.when(F.col("_pe").isNotNull(),
                      score(F.col("_pe.e"), F.coalesce(F.col("_pe.r"), slim("_carry", rd_fields)))
                      ).otherwise(F.col("_pf"))
        cols += [score(F.col("_e"), resolved).alias("_score"), prev.alias("_prev_score")]
    return joined.select(*cols)


def change_gate(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                chunk: Column | None = None, prev: str = "_prev") -> DataFrame:
    """Keep a row unless its ``value`` equals exactly that of the key's previous row.

    The first row of each key is kept, so A, A, B, A gives A, B, A.  ``value``
    must not be NULL.  If ``chunk`` is None the frame's chunk column is reused.
    """
    if chunk is not None:
        df = df.withColumn(CHUNK, chunk)
    ordering = [F.col(c) for c in order]
    w = chunk_window(keys, ordering)
    scanned = cut_lineage(df.withColumn("_pl", F.lag(value).over(w))
                          .withColumn("_first", F.row_number().over(w) == 1))
    summary = scanned.groupBy(*_part(keys, CHUNK)).agg(
        F.max_by(value, F.struct(*ordering)).alias("_last"))
    carry = summary.select(*_part(keys, CHUNK), F.lag("_last").over(
        summary_window(keys)).alias("_pc"))
    joined = join_carry(scanned, carry, keys)
    previous = F.when(F.col("_first"), F.col("_pc")).otherwise(F.col("_pl"))
    out = joined.withColumn(prev, previous)
    return (out.where(F.col(prev).isNull() | (F.col(value) != F.col(prev)))
            .drop("_pl", "_first", "_pc"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  value: Column, out: str) -> DataFrame:
    """Append as ``out`` the sum of ``value`` over the key's rows up to and including each row."""
    rows = cut_lineage(df.withColumn(CHUNK, chunk).withColumn(out, value))
    sums = rows.groupBy(*_part(keys, CHUNK)).agg(F.sum(out).alias("_sum"))
    before = sums.select(*_part(keys, CHUNK), F.sum("_sum").over(
        summary_window(keys).rowsBetween(UNBOUNDED, -1)).alias("_before"))
    upto = chunk_window(keys, order).rowsBetween(UNBOUNDED, 0)
    joined = join_carry(rows.withColumn(out, F.sum(out).over(upto)), before, keys)
    return joined.withColumn(out, F.col(out) + F.coalesce(F.col("_before"), F.lit(0))).drop(CHUNK, "_before")


def peak_rate(df: DataFrame, group: Sequence[str], ts: str, weight: str | None = None) -> DataFrame:
    """One row: the highest rows-per-second of any group over its own time span.

    With ``weight`` each row counts as that many rows (e.g. the lines of a file).
    """
    per_group = df.groupBy(*group).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_n"),
        (F.unix_micros(F.max(ts).cast("timestamp")) - F.unix_micros(F.min(ts).cast("timestamp")))
        .alias("_span"))
    rate = F.col("_n") / F.greatest(F.col("_span") / F.lit(1e6), F.lit(1.0))
    return per_group.agg(F.max(rate).alias("rate"))


def chunk_seconds_for(rates: list[float], target_rows: int = TARGET_CHUNK_ROWS) -> int:
    """Chunk width in seconds so that ``sum(rates)`` rows per second fill about ``target_rows``."""
    total = sum(r for r in rates if r)
    if total <= 0:
        return MAX_CHUNK_SECONDS
    return int(min(MAX_CHUNK_SECONDS, max(1, target_rows // total)))
