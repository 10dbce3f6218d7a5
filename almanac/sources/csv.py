"""CSV exports read with declared schemas; malformed lines go to a quarantine folder.

Both readers read every field as text first, so that no line is silently coerced: a field
that does not parse as its declared type, or a line with the wrong number of fields, sends
the whole line to quarantine with the reason, and the good rows come back typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.sources.tables import GAMES_SCHEMA, NAMES_SCHEMA

_CORRUPT = "_corrupt_record"

# Tokens the game sales export uses for a missing value, besides an empty field.
GAMES_MISSING_TOKENS = ["N/A", "NA", "null"]


def _text_schema(schema: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType()) for f in schema.fields]
    return T.StructType([*fields, T.StructField(_CORRUPT, T.StringType())])


def _read_text_fields(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str, null_tokens: list[str], multiline: bool
) -> DataFrame:
    raw = (
        spark.read.schema(_text_schema(schema))
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )
    cleaned = []
    for f in schema.fields:
        c = F.col(f.name)
        if null_tokens:
            c = F.when(c.isin(null_tokens), F.lit(None).cast("string")).otherwise(c)
        cleaned.append(c.alias(f.name))
    return raw.select(*cleaned, F.col(_CORRUPT))


def _typed_with_quarantine(
    text: DataFrame, schema: T.StructType, quarantine_path: str | None
) -> DataFrame:
    typed: list[Column] = []
    failures: list[Column] = []
    for f in schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            typed.append(raw.alias(f.name))
            continue
        parsed = F.trim(raw).try_cast(f.dataType)
        typed.append(parsed.alias(f.name))
        failures.append(F.when(raw.isNotNull() & parsed.isNull(), F.lit(f"bad {f.name}")))
    reason = F.coalesce(F.when(F.col(_CORRUPT).isNotNull(), F.lit("malformed line")), *failures)
    checked = text.select(*typed, F.col(_CORRUPT), reason.alias("_reason"))
    if quarantine_path is not None:
        bad = checked.where(F.col("_reason").isNotNull()).select(
            F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]))).alias("line"),
            F.col("_reason").alias("reason"),
        )
        bad.write.mode("overwrite").parquet(quarantine_path)
    return checked.where(F.col("_reason").isNull()).select(*[F.col(f.name) for f in schema.fields])


def read_games_csv(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read a Latin-1 game sales export.

    Header ``Rank,Name,Platform,Publisher,Developer,Critic_Score,User_Score,Total_Shipped,Year``
    (names matched ignoring case), fields quoted with doubled inner quotes, ``N/A``, ``NA``,
    ``null`` and empty fields read as null. Returns rows typed as ``GAMES_SCHEMA``.
    """
    # quoted fields may hold line breaks, so a file is parsed as a whole (one task per file)
    text = _read_text_fields(spark, path, GAMES_SCHEMA, "ISO-8859-1", GAMES_MISSING_TOKENS, True)
    return _typed_with_quarantine(text, GAMES_SCHEMA, quarantine_path)


def read_names_csv(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read a UTF-8 national names export with header ``Id,Name,Year,Gender,Count``.

    Empty fields read as null; quoted leading and trailing blanks are kept.
    """
    text = _read_text_fields(spark, path, NAMES_SCHEMA, "UTF-8", [], False)
    return _typed_with_quarantine(text, NAMES_SCHEMA, quarantine_path)


__all__ = ["GAMES_MISSING_TOKENS", "read_games_csv", "read_names_csv"]
