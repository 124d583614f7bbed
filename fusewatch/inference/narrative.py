"""Narratives for incidents from a caller-supplied text generator.

Only incidents that passed the change gate are narrated.  The generator
continues the alert prompt; every occurrence of the prompt is removed from its
output and the rest is stripped.  Generation is unseeded, so narratives must
be written once before several consumers read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fusewatch.functions.text import alert_prompt, clean_completion
from fusewatch.session import ship_package

# A generator maps (prompts, max_new_tokens) to generated texts that start with the prompt.
Generator = Callable[[list[str], int], list[str]]

MAX_NEW_TOKENS = 25


def narrate(incident_rows: DataFrame, generator_factory: Callable[[], Generator],
            max_new_tokens: int = MAX_NEW_TOKENS) -> DataFrame:
    """Add ``llm_summary`` to incidents: the cleaned continuation of each alert prompt."""
    with_prompt = incident_rows.withColumn(
        "_prompt", alert_prompt(F.col("fused_raw"), F.col("rl_action")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = generator_factory()
        for pdf in batches:
            texts = generate(list(pdf["_prompt"]), max_new_tokens) if len(pdf) else []
            yield pdf.assign(_generated=pd.Series(texts, index=pdf.index, dtype="object"))

    ship_package(incident_rows.sparkSession)
    schema = StructType([*with_prompt.schema.fields, StructField("_generated", StringType())])
    generated = with_prompt.mapInPandas(run, schema)
    return (generated.withColumn("llm_summary", clean_completion(F.col("_generated"), F.col("_prompt")))
            .drop("_prompt", "_generated"))
