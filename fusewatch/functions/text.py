"""Text rules: feed line splitting, white-space stripping, prompts and cells.

The rules follow Python's string semantics where the data was produced by
Python code: ``str.splitlines`` for feed bodies and ``str.strip`` for model
output, which both treat more characters as line breaks or blanks than
Java's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks of str.splitlines: CR LF as one break, then LF, VT, FF, CR,
# the separators 0x1C-0x1E, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR.
LINE_BREAK = r"(?:\r\n|[\n\u000B\u000C\r\u001C-\u001E\u0085  ])"

# Characters stripped by str.strip: Unicode white space plus 0x1C-0x1F.
WHITE = r"[\s\u001C-\u001F]"

# The one-line alert the narrative model continues.
PROMPT_HEAD = "Security Alert: Fused Threat Score is "
PROMPT_ACTION = ". Action: "
PROMPT_TAIL = ". Analysis:"


def split_feed_lines(body: Column) -> Column:
    """Array of the body's lines; one break at the very end is dropped, '' has none."""
    trimmed = F.regexp_replace(body, LINE_BREAK + r"\z", "")
    return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_BREAK, -1))


def strip_white(text: Column) -> Column:
    """Strip leading and trailing Unicode white space and 0x1C-0x1F."""
    return F.regexp_replace(text, r"(?U)^" + WHITE + r"+|" + WHITE + r"+$", "")


def shortest_decimal(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, e.g. 45.5 or 70.0."""
    text = x.cast("string")
    # Java writes doubles under 0.001 as d.dddE-n; its digits are kept and the point is moved.
    digits = F.concat(F.regexp_extract(text, r"(\d)\.", 1),
                      F.regexp_replace(F.regexp_extract(text, r"\.(\d+)E", 1), r"^0$", ""))
    zeros = -F.regexp_extract(text, r"E(-\d+)$", 1).try_cast("int") - 1
    small = F.concat(F.regexp_extract(text, "^(-?)", 1), F.lit("0."), F.repeat(F.lit("0"), zeros), digits)
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$", ".0")
    return F.when(text.contains("E-"), small).when(text.contains("E"), plain).otherwise(text)


def alert_prompt(score: Column, action: Column) -> Column:
    """The alert prompt for an unrounded score and its action."""
    return F.concat(F.lit(PROMPT_HEAD), shortest_decimal(score), F.lit(PROMPT_ACTION),
                    action, F.lit(PROMPT_TAIL))


def clean_completion(generated: Column, prompt: Column) -> Column:
    """Remove every occurrence of the prompt from the generated text, then strip it."""
    return strip_white(F.replace(generated, prompt, F.lit("")))


def markdown_cell(text: Column) -> Column:
    """Text made safe for one Markdown table cell: \\ doubled, | escaped, breaks as <br>."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("|"), F.lit("\\|"))
    return F.regexp_replace(escaped, r"\r\n|\n|\r", "<br>")


def assets_text(assets: Column) -> Column:
    """Assets as a bracketed list of single-quoted items, e.g. ['a', 'b']; [] if empty."""
    quoted = F.transform(assets, lambda a: F.concat(F.lit("'"), a, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
