"""Consumption API responses: validity, de-duplication and record parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "struct<subscription:long, region:string, service:string, cluster:long, window_start:string, "
    "records:array<struct<ts:string, meter:string, quantity:string>>, page:int, next:string>"
)


def body_digest(col: str = "body") -> Column:
    """SHA-256 of the body: byte-identical bodies share it. Grouping on the
    digest shuffles 64 characters per row instead of the whole body."""
    return F.sha2(F.col(col), 256)


def parsed_body(col: str = "body") -> Column:
    """The body's known fields; one of an unexpected type is null and costs no other."""
    return F.from_json(F.col(col), BODY_SCHEMA, {"mode": "PERMISSIVE"})


def is_json_object(col: str = "body") -> Column:
    """Whether the text is one JSON object and nothing else.

    The parser ignores text after a value. Such text can't fit into both a list
    and an object around the body, so the body must also parse within either.
    """
    kind = F.schema_of_variant(F.try_parse_json(F.col(col)))
    within = [F.try_parse_json(F.concat(F.lit(a), F.col(col), F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"body":', "}"))]
    return F.coalesce(kind.startswith("OBJECT") & within[0] & within[1], F.lit(False))


def with_validity(df: DataFrame) -> DataFrame:
    """Add `_j` (the parsed body) and `valid_json` (a well-formed JSON object)."""
    return df.withColumn("_j", parsed_body()).withColumn("valid_json", is_json_object())


def first_fetch_per_body(responses: DataFrame) -> DataFrame:
    """One response per distinct body: the one with the smallest response_id.

    A `min_by` aggregate on the body digest combines copies on the map side,
    so a body fetched many times still ships one row per task.
    """
    cols = responses.columns
    picked = responses.groupBy(body_digest().alias("_digest")).agg(
        F.min_by(F.struct(*cols), F.col("response_id")).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def api_records(responses: DataFrame) -> DataFrame:
    """One row per usage record of the distinct, valid 200 responses."""
    ok = first_fetch_per_body(responses.where(F.col("status_code") == 200))
    parsed = with_validity(ok).where(F.col("valid_json"))
    rec = parsed.select("response_id", "_j", F.posexplode("_j.records").alias("record_index", "_r"))
    return rec.select(
        "response_id", F.col("record_index").cast("int"),
        F.col("_j.subscription").alias("subscription_id"), F.col("_j.cluster").alias("cluster_id"),
        F.col("_j.region").alias("region"), F.col("_j.service").alias("service"),
        F.try_to_timestamp(F.col("_j.window_start")).alias("window_start"),
        F.try_to_timestamp(F.col("_r.ts")).alias("ts"), F.col("_r.meter").alias("meter"),
        F.col("_r.quantity").try_cast("double").alias("quantity"))


def invalid_bodies(responses: DataFrame) -> DataFrame:
    """200 responses whose body is not a valid JSON object (the quarantine)."""
    return (with_validity(responses.where(F.col("status_code") == 200))
            .where(~F.col("valid_json")).drop("_j", "valid_json"))
