"""Column expressions shared by the batch and streaming jobs."""

from fusewatch.functions.numeric import plus_zero, round_exact, round_scaled
from fusewatch.functions.scoring import (
    ACTIONS, anomaly_state, audit_severity, fuse, is_lockdown, physical_risk,
    response_action, risk_level, risk_status_label, signal_band, url_risk)
from fusewatch.functions.text import (
    alert_prompt, assets_text, clean_completion, markdown_cell, shortest_decimal,
    split_feed_lines, strip_white)
from fusewatch.functions.timefmt import ctime_text, event_time_text, report_time_text
from fusewatch.functions.jsontext import is_json_object, parse_json_object

__all__ = [
    "ACTIONS", "alert_prompt", "anomaly_state", "assets_text", "audit_severity",
    "clean_completion", "ctime_text", "event_time_text", "fuse", "is_json_object",
    "is_lockdown", "markdown_cell", "parse_json_object", "physical_risk", "plus_zero",
    "report_time_text", "response_action", "risk_level", "risk_status_label",
    "round_exact", "round_scaled", "shortest_decimal", "signal_band", "split_feed_lines",
    "strip_white", "url_risk",
]
