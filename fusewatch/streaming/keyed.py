"""Operators that keep state per key in Spark's state store, across micro-batches and restarts.

State and event-time timers live in the query's checkpoint. Each processor does one small thing to
the rows of a key; decoding, scoring and formatting stay in the plan around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StructType

from fusewatch.session import ship_package

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Offsets that differ only in their last bits share one key, so that a busy topic partition spreads over tasks.
OFFSET_BITS = 20
#: Sites share this many keys, since each call for a key costs far more than its rows do.
GROUPS = 256
#: Keys that share the events of one site. Each gets all readings of the site.
LANES = 4


def group_of(*columns: str) -> Column:
    """The group, one of ``GROUPS``, whose state holds rows with these values."""
    return F.pmod(F.xxhash64(*columns), F.lit(GROUPS))


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed processors need."""
    before = spark.conf.get(STORE, None)
    spark.conf.set(STORE, ROCKS)
    try:
        yield
    finally:
        spark.conf.unset(STORE) if before is None else spark.conf.set(STORE, before)


# Records seen before.

def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges [start, end) joined where they touch or overlap, in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] > reach[:-1]
    last = np.append(first[1:], True)
    return starts[first], reach[last]


class FirstSeen(StatefulProcessor):
    """Passes each offset of a key once. Offsets seen are kept as ranges, which merge as gaps fill."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (self.seen.get() if self.seen.exists() else ([], [])))
        for batch in rows:
            batch = batch.drop_duplicates("offset")
            offsets = batch["offset"].to_numpy(np.int64)
            at = np.searchsorted(starts, offsets, "right") - 1
            known = (at >= 0) & (offsets < np.append(ends, 0)[at])
            starts, ends = merge_ranges(np.append(starts, offsets), np.append(ends, offsets + 1))
            yield batch[~known]
        self.seen.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def first_seen(records: DataFrame) -> DataFrame:
    """Records of a stream that no earlier row had, by topic, partition and offset. Order doesn't matter."""
    ship_package(records.sparkSession)
    blocks = records.withColumn("_block", F.shiftright("offset", OFFSET_BITS))
    return blocks.groupBy("topic", "partition", "_block").transformWithStateInPandas(
        FirstSeen(), records.schema, "Append", "None")


# Changes of a value.

def changes(events: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """One row per change of ``value`` within ``keys``; the first row of a key counts as one.

    Rows of a micro-batch are put in ``order``, and later micro-batches must come after them. The
    columns ``keys``, ``order`` and ``value`` must not be NULL. All rows that a micro-batch has of a
    key are ordered in one task: limit the files or offsets per trigger when draining a backlog.
    """
    fields, order = [*keys, value], list(order)
    last = ", ".join(f"`{c}` array<{events.schema[c].dataType.simpleString()}>" for c in fields)

    def run(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(batches)).sort_values(order, kind="stable")
        seen = batch[fields]
        if state.exists:
            seen = pd.concat([pd.DataFrame(dict(zip(fields, state.get))), seen])
        before = seen.groupby(list(keys), sort=False)[value].shift()
        state.update(tuple(c.tolist() for _, c in seen.drop_duplicates(list(keys), keep="last").items()))
        # The first row of a key has nothing before it, and so differs.
        yield batch.loc[(before != seen[value]).to_numpy()[len(seen) - len(batch):], names]

    ship_package(events.sparkSession)
    # Whole numbers that may be NULL would pass through pandas as doubles; as text they stay exact.
    loose = [f for f in events.schema if isinstance(f.dataType, (IntegerType, LongType))
             and f.name not in {*keys, *order}]
    packed = events.withColumns({f.name: F.col(f.name).cast("string") for f in loose})
    names = packed.columns
    kept = packed.withColumn("_group", group_of(*keys)).groupBy("_group").applyInPandasWithState(
        run, packed.schema, last, "append", GroupStateTimeout.NoTimeout)
    return kept.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in loose}) if loose else kept


# Events with the reading that was known when they happened.

READING, EVENT, MARK = 0, 1, 2
_NO_READING = -(1 << 63)


def latest_known(events: np.ndarray, known: np.ndarray, rank: np.ndarray, event_sites=0, sites=0) -> np.ndarray:
    """For each event time, the row of its site with the greatest ``rank`` of those known by then; -1 if there is none."""
    n, event_sites, sites = len(known), np.broadcast_to(event_sites, len(events)), np.broadcast_to(sites, len(known))
    # Ranks grow from site to site, so that one running maximum serves all sites.
    ranked = np.lexsort((*rank.T[::-1], sites))
    place = np.full(n + len(events), -1)
    place[ranked] = np.arange(n)
    order = np.lexsort((np.arange(len(place)) >= n, np.append(known, events), np.append(sites, event_sites)))
    place[order] = np.maximum.accumulate(place[order])
    row = np.append(ranked, -1)[place[n:]]
    return np.where(np.append(sites, 0)[row] == event_sites, row, -1)


#: What is kept of an event or reading that waits.
_WAITING = pa.schema({
    "kind": pa.int32(), "site_id": pa.int64(), "moment": pa.int64(), "partition": pa.int32(), "offset": pa.int64(),
    "topic": pa.string(), "timestamp": pa.string(), "indicator": pa.string(), "type": pa.string(), "confidence": pa.float64(),
    "reading_ts": pa.int64(), "reading_id": pa.int64(), "person_count": pa.int32()})
_JOINED = ("site_id long, moment long, partition int, offset long, topic string, timestamp string, indicator string, "
           "type string, confidence double, reading_id long, person_count int")
_JOINED_NAMES = [c.split()[0] for c in _JOINED.split(", ")]


def _pack(rows: pd.DataFrame) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _WAITING, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_table(pa.Table.from_pandas(rows, _WAITING, preserve_index=False))
    return out.getvalue().to_pybytes()


def _unpack(packs: list[bytes]) -> list[pd.DataFrame]:
    return [pa.ipc.open_stream(bytes(p)).read_pandas() for p in packs]


def _join_known(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold events until both inputs have passed them, then join each with its reading.

    The state of a key is the latest reading of each site known at the watermark, and the events and
    readings after it. Rows that come together are packed together, and stay so until the watermark
    reaches the earliest of all that wait.
    """
    now = state.getCurrentWatermarkMs() * 1000
    earliest, packs = state.get if state.exists else (None, [])
    new = [b.loc[b["kind"] != MARK, _WAITING.names] for b in batches if len(b)]
    firsts = [int(b["moment"].min()) for b in new if len(b)]
    earliest = min([*firsts, *([] if earliest is None else [earliest])], default=None)
    if earliest is not None and earliest <= now:
        rows = pd.concat([*_unpack(packs), *new], ignore_index=True)
        due, read = rows["moment"] <= now, rows["kind"] == READING
        out = rows[due & ~read].drop_duplicates(["site_id", "topic", "partition", "offset"])
        past = rows[due & read].sort_values(["site_id", "reading_ts", "reading_id"], ignore_index=True)
        later, newest = rows[~due], past.drop_duplicates("site_id", keep="last").assign(moment=_NO_READING)
        earliest = int(later["moment"].min()) if len(later) else None
        packs, new = [], [pd.concat([newest, later])]
        if len(out):
            row = latest_known(*(x.to_numpy() for x in (out["moment"], past["moment"], past[["reading_ts", "reading_id"]],
                                                        out["site_id"], past["site_id"])))
            found = past[["reading_id", "person_count"]].astype({"reading_id": "Int64", "person_count": "Int32"}).reindex(row)
            yield out.assign(reading_id=found["reading_id"].array, person_count=found["person_count"].array)[_JOINED_NAMES]
    added = pd.concat(new) if new else []
    packs = [*packs, _pack(added)] if len(added) else packs
    if packs:
        state.update((earliest, packs))
    elif state.exists:
        state.remove()
    if earliest is not None:
        # Spark calls again once the watermark is past this time, not when it is there.
        state.setTimeoutTimestamp(max(-(-earliest // 1000) - 1, 1))


def join_live(events: DataFrame, readings: DataFrame, marks: DataFrame, delay: str = "1 second",
              lanes: int = LANES) -> DataFrame:
    """Events of a stream, each with its site's latest reading among those that had arrived by then.

    ``events`` (``site_id, topic, partition, offset, ts`` and payload fields) come in order of ``ts``
    and ``readings`` (``site_id, ts, received_at, reading_id, person_count``) of ``received_at``, but
    for ``delay``. An event's reading has the greatest ``(ts, reading_id)`` of those taken and
    received by the event's ``ts``. An event is released once both streams have passed it, so how
    rows are dealt over micro-batches doesn't matter. Copies of an event are dropped.

    ``marks`` (``at``) is a stream of times up to which both inputs are complete. It releases what
    waits for a quiet input; rows from before a mark that come after it are too late and are dropped.

    Sites share keys. The events of a site are dealt over ``lanes`` of them, each with all its
    readings, so a busy site doesn't fall to one task.
    """
    spark = events.sparkSession
    ship_package(spark)
    moment = lambda c: F.unix_micros(c.cast("timestamp"))
    empty = {"site_id": "long", "topic": "string", "partition": "int", "offset": "long", "timestamp": "string",
             "indicator": "string", "type": "string", "confidence": "double", "moment": "long", "reading_ts": "long",
             "reading_id": "long", "person_count": "int", "lane": "int"}
    numbers = {"long", "int", "double"}

    def rows(df: DataFrame, kind: int, at: str, given: dict) -> DataFrame:
        # Numbers that don't apply are 0, not NULL: whole numbers stay whole in pandas, and NULL keys would mix with others.
        return df.select(F.col(at).cast("timestamp").alias("at"), F.lit(kind).alias("kind"), *(
            given.get(c, F.lit(0 if t in numbers else None)).cast(t).alias(c) for c, t in empty.items()))

    own = {c: F.col(c) for c in ("site_id", "topic", "partition", "offset", "timestamp", "indicator", "type", "confidence")}
    lane = F.pmod(F.xxhash64("partition", "offset"), F.lit(lanes))
    mark = rows(marks, MARK, "at", {})
    happened = rows(events, EVENT, "ts", own | {"moment": moment(F.col("ts")), "lane": lane})
    arrived = rows(readings.where("site_id is not null"), READING, "received_at", {
        "site_id": F.col("site_id"), "reading_id": F.col("reading_id"), "person_count": F.col("person_count"),
        "reading_ts": moment(F.col("ts")), "moment": moment(F.greatest("ts", "received_at"))})
    arrived = arrived.unionByName(mark).withWatermark("at", delay)
    spread = arrived.withColumn("lane", F.explode(F.when(F.col("kind") == READING, F.sequence(F.lit(0), F.lit(lanes - 1)))
                                                  .otherwise(F.array(F.lit(0)))))
    both = happened.unionByName(mark).withWatermark("at", delay).unionByName(spread)
    joined = both.withColumn("_group", group_of("site_id")).groupBy("_group", "lane").applyInPandasWithState(
        _join_known, _JOINED, "earliest long, packs array<binary>", "append", GroupStateTimeout.EventTimeTimeout)
    return joined.withColumn("ts", F.timestamp_micros("moment").cast("timestamp_ntz")).drop("moment")


# Running totals of a key's values.

class Scores(StatefulProcessor):
    """Counts a key's distinct values and keeps its last five rows; each batch gives one row per key it touches."""

    def init(self, handle) -> None:
        self.counts = handle.getMapState("counts", "value double", "n long")
        self.recent = handle.getListState("recent", "seq long, value double, label string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        recent = [tuple(r) for r in self.recent.get()]
        for batch in rows:
            values, added = np.unique(batch["value"].to_numpy(float) + 0.0, return_counts=True)
            for v, n in zip(values.tolist(), added.tolist()):
                before = self.counts.getValue((v,))[0] if self.counts.containsKey((v,)) else 0
                self.counts.updateValue((v,), (before + n,))
            newest = batch.nlargest(5, "seq")
            recent = sorted([*recent, *zip(newest["seq"].tolist(), newest["value"].tolist(), newest["label"].tolist())],
                            key=lambda r: -r[0])[:5]
        self.recent.put(recent)
        found = sorted((k[0], v[0]) for k, v in self.counts.iterator())
        yield pd.DataFrame({
            "site_id": [key[0]], "seq": [recent[0][0]], "label": [recent[0][2]], "recent": [[r[1] for r in recent]],
            "values": [[v for v, _ in found]], "counts": [[n for _, n in found]]})

    def close(self) -> None:
        pass


def running_scores(rows: DataFrame) -> DataFrame:
    """``site_id, seq, label, recent, values, counts`` of every site that a micro-batch of ``rows`` touches.

    ``rows`` has ``site_id, seq, value`` and ``label``. ``recent`` holds the last five values, newest first.
    """
    ship_package(rows.sparkSession)
    return rows.groupBy("site_id").transformWithStateInPandas(
        Scores(), "site_id long, seq long, label string, recent array<double>, values array<double>, counts array<long>",
        "Append", "None")
