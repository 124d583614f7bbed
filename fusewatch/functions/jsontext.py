"""Strict reading of JSON text.

A text is a JSON object only if it is one strict JSON object and nothing else
(no single quotes, no NaN tokens, no text after the closing brace).  Fields are
matched by exact name; a field of the wrong JSON type reads as NULL, also where
text is expected and a number given.  Of repeated keys the last one counts if
the session allows them (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}


def is_json_object(text: Column) -> Column:
    """True if ``text`` is a strict JSON object; false for NULL and other values."""
    # The parser ignores what follows a complete value, so the text is parsed as a list's only item.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(
        text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*\z") & alone.isNotNull()
        & F.try_variant_get(alone, "$[1]", "variant").isNull(),
        F.lit(False))


def parse_json_object(text: Column, schema: StructType, is_object: Column | None = None) -> Column:
    """Struct of the schema's fields; all fields NULL when ``text`` is not an object.

    ``is_object`` may pass an already computed ``is_json_object(text)`` column.
    """
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    typed = StructType([StructField(f.name, VariantType()) if f.name in texts else f for f in schema.fields])

    def field(p: Column, name: str) -> Column:
        value = p[name]
        if name in texts:
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        return value.alias(name)

    parsed = F.transform(F.array(F.from_json(text, typed, STRICT_JSON)),
                         lambda p: F.struct(*[field(p, f.name) for f in schema.fields]))[0]
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    flag = is_json_object(text) if is_object is None else is_object
    return F.when(flag, parsed).otherwise(empty)


def evaluate_once(df: DataFrame, expensive: list[str]) -> DataFrame:
    """Stop the optimizer from copying expensive column expressions into later filters.

    A filter on a parsed field is normally rewritten in terms of the parser
    call itself, so a document is parsed once per predicate.  Passing the
    ``expensive`` columns through a one-row generator keeps each parse
    evaluated exactly once; the other columns pass beside the generator, so
    unused ones are still pruned from the scan.
    """
    cheap = [c for c in df.columns if c not in expensive]
    return df.select(*cheap, F.inline(F.array(F.struct(*[F.col(c) for c in expensive]))))
