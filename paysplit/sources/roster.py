"""Roster deliveries: landed JSON payloads listing an institution's professionals.

A payload is a JSON array of professionals, or an object whose ``data``
field holds that array.  Parsing happens in the JVM with ``from_json``; a
payload that is not valid JSON yields no professionals and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFESSIONAL = "struct<id: string, nome: string, cpf: string, ativo: string>"
WRAPPED_SCHEMA = f"struct<data: array<{PROFESSIONAL}>>"


def parsed_deliveries(feed: DataFrame) -> DataFrame:
    """Each delivery with ``entries``: its professionals as an array, NULL when the payload does not parse.

    The parser stops at the end of the first value, so each payload is read inside another value: text after it then
    breaks that value, and the whole payload is bad.
    """
    payload = F.col("payload")
    is_array = F.ltrim(payload).startswith("[")
    as_array = F.from_json(F.concat(F.lit('{"data":'), payload, F.lit("}")), WRAPPED_SCHEMA)["data"]
    objects = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<{WRAPPED_SCHEMA}>")
    as_object = F.when(F.size(objects) == 1, F.element_at(objects, 1)["data"])
    return feed.withColumn("entries", F.when(is_array, as_array).otherwise(as_object))


def roster_entries(feed: DataFrame) -> DataFrame:
    """One row per professional of each parsable delivery, with its 0-based position.

    tax_id is the entry's cpf as delivered (a JSON number becomes its
    digits); missing or empty gives NULL.
    """
    return parsed_deliveries(feed).filter(F.col("entries").isNotNull()).select(
        "delivery_id", "institution_id", "received_at",
        F.posexplode("entries").alias("position", "entry"),
    ).select(
        "delivery_id", "institution_id", "received_at",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("entry.cpf") == "", None).otherwise(F.col("entry.cpf")).alias("tax_id"),
    )


def bad_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries whose payload does not parse as a roster."""
    return parsed_deliveries(feed).filter(F.col("entries").isNull()).select(
        "delivery_id", "institution_id", "received_at", F.lit("payload does not parse").alias("reason"))


def roster_scan(feed: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Tax ids of every professional of every parsable delivery.

    With ``quarantine`` (a new folder), the deliveries whose payload does not
    parse are written there so they can be re-delivered.
    """
    if quarantine:
        bad_deliveries(feed).write.parquet(quarantine)
    return roster_entries(feed).select("delivery_id", "institution_id", "position", "tax_id")


def roster_limit(feed: DataFrame, delivery_id: int, n: int) -> DataFrame:
    """The first ``n`` professionals of one delivery, in array order."""
    return (
        roster_entries(feed.filter(F.col("delivery_id") == delivery_id))
        .filter(F.col("position") < n)
        .select("delivery_id", "position", "tax_id")
    )
