"""Repair of an incident log: damaged fields are recovered and incidents logged twice in a row dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.timefmt import ctime_text
from fusewatch.operators.ordered import change_gate, id_chunk
from fusewatch.plans.dashboard import LOG_CHUNK_IDS
from fusewatch.session import stored
from fusewatch.sources.incident_log import INCIDENT_FIELDS, parse_log
from fusewatch.sources.sinks import incident_line

ACTIONS = ("NO-OP", "ALERT-ADMIN", "ISOLATE-NETWORK", "EMERGENCY-LOCKDOWN")
REPAIRED = ["occurred_at", "fused_score", "rl_action", "llm_summary", "assets"]

_CTIME = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) ([ 1-3][0-9]) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([0-9]{4})\z"
_NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_BLANK = r"[\s\p{Z}\x1C-\x1F\x85]+"


def ctime_value(text: Column) -> Column:
    """The time that ``ctime_text`` wrote; NULL for other texts. The weekday may be wrong."""
    plain = F.regexp_replace(F.regexp_replace(text, _CTIME, "$4 $1 $2 $3"), "  ", " ")
    return F.when(text.rlike(_CTIME), F.try_to_timestamp(plain, F.lit("yyyy MMM d HH:mm:ss")).cast("timestamp_ntz"))


def _score_text(line: Column) -> Column:
    """A score given as text, if the text is a JSON number."""
    value = F.try_variant_get(F.try_parse_json(line), "$.fused_score", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def repaired_incidents(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> tuple[DataFrame, DataFrame]:
    """The incidents to keep, with repaired fields, and the lines that can't be read.

    An incident is dropped if all its repaired fields equal those of the site's incident before it.
    Only digests of the fields are put in order. Repairing a repaired log changes nothing.
    """
    parsed = stored(parse_log(log), "parsed_log")
    action = F.upper(F.regexp_replace("rl_action", rf"^{_BLANK}|{_BLANK}\z", ""))
    rows = parsed.where("parsed").select(
        "seq", "site_id", "written_at", ctime_value(F.col("timestamp")).alias("occurred_at"),
        F.when(F.col("fused_score").isNull(), _score_text(F.col("line"))).otherwise(F.col("fused_score")).alias("fused_score"),
        F.when(action.isin(*ACTIONS), action).otherwise(F.col("rl_action")).alias("rl_action"), "llm_summary", "assets")
    rows = stored(rows, "repaired_log")
    digests = rows.select("site_id", "seq", F.sha2(F.to_json(F.struct(*REPAIRED)), 256).alias("digest"))
    kept = change_gate(digests, ["site_id"], ["seq"], "digest", id_chunk(F.col("seq"), chunk_ids))
    return (rows.join(kept.select("seq"), "seq", "left_semi"),
            parsed.where("NOT parsed").drop("parsed", *INCIDENT_FIELDS))


def log_lines(repaired: DataFrame) -> DataFrame:
    """Repaired incidents in the layout of the incident log, one JSON line each."""
    return incident_line(repaired.withColumn("timestamp", ctime_text(F.col("occurred_at")))).select(
        "seq", "site_id", "written_at", "line")
