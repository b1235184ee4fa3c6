"""Pair lines: split into fields, parse into typed (key, value), quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.functions.parsing import canonical_pair, pair_key_value, pair_valid, split_fields
from numbrew.operators.copies import with_copies
from numbrew.operators.lines import distinct_lines


def split_pair_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated field of every distinct line:
    file_id, line_no, pos (1-based), token."""
    distinct = distinct_lines(lines.select("file_id", "line_no", "line"))
    return distinct.select(
        "file_id", "line_no", F.posexplode(split_fields(F.col("line"))).alias("pos0", "token")
    ).select("file_id", "line_no", (F.col("pos0") + 1).cast("bigint").alias("pos"), "token")


def _pairs_with_bad_text(lines: DataFrame) -> DataFrame:
    key, value = pair_key_value(F.col("line"))
    parsed = lines.select(
        "file_id",
        "line_no",
        key.alias("key"),
        value.alias("value"),
        F.when(~pair_valid(key, value), F.col("line")).alias("bad_line"),
    )
    return distinct_lines(parsed)


def split_pairs(lines: DataFrame) -> DataFrame:
    """Distinct lines as (file_id, line_no, key, value, bad_line): bad_line
    holds the stored text of an invalid line and is null for a valid one
    (select valid lines with ``valid_rows``)."""
    return _pairs_with_bad_text(lines)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_line").isNull())


def invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_line").isNotNull())


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Distinct valid pair lines: file_id, line_no, key, value.

    Lines are parsed before de-duplication, so the shuffle moves four longs
    per line, and validity is filtered after it, so each line is parsed once.
    """
    key, value = pair_key_value(F.col("line"))
    parsed = lines.select("file_id", "line_no", key.alias("key"), value.alias("value"))
    return distinct_lines(parsed).where(pair_valid(F.col("key"), F.col("value")))


def counted_pairs(lines: DataFrame) -> DataFrame:
    """Every row with its ``key``, ``value`` and ``copies``, for sums that count each line once.

    ``value`` is null for lines that do not parse.  They are not filtered out
    here: Spark would repeat the parse for that.  No row is shuffled, however
    many lines there are; rows that have ``copies`` already keep them.
    """
    key, value = pair_key_value(F.col("line"))
    rows = lines if "copies" in lines.columns else with_copies(lines)
    others = [c for c in rows.columns if c not in ("line", "loaded_at")]
    parsed = rows.select(*others, key.alias("key"), value.alias("value"))
    return parsed.withColumn("value", F.when(F.col("key").isNotNull(), F.col("value")))


def invalid_pair_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that do not parse: file_id, line_no, line as stored.

    Invalid lines are selected before de-duplication (copies are exact, so
    validity is the same for every copy): the shuffle carries only the few
    invalid rows.
    """
    key, value = pair_key_value(F.col("line"))
    return distinct_lines(lines.where(~pair_valid(key, value)).select("file_id", "line_no", "line"))


def normalized_pairs(lines: DataFrame) -> DataFrame:
    """Valid lines as canonical 'key value' text: file_id, line_no, line."""
    return parse_pair_lines(lines).select(
        "file_id", "line_no", canonical_pair(F.col("key"), F.col("value")).alias("line")
    )


def pair_struct(pairs: DataFrame) -> DataFrame:
    """Name the two fields of each pair as one struct column ``pair``."""
    return pairs.select(*[c for c in pairs.columns if c not in ("key", "value")], F.struct("key", "value").alias("pair"))
