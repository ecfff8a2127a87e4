"""Request bodies posted to the decrypt and echo endpoints, answered in batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.crypto import unseal, url_payload
from feedtally.functions.json_records import ECHO_RECORD, bind_by_route, bind_echo, json_parses
from feedtally.plans.requests import LOG_IV, LOG_KEY, PARAM
from feedtally.session import new_folder
from feedtally.sources.outputs import written
from feedtally.sources.tables import read_table

DECRYPT_ROUTE = "/svc/decrypt"
ECHO_ROUTE = "/svc/echo"
BODY_RECORDS = {DECRYPT_ROUTE: {"crypt": "string"}, ECHO_ROUTE: ECHO_RECORD}


def repair_escaped_json(spark: SparkSession, root: str) -> DataFrame:
    """Bodies with every backslash removed, and whether the result is valid JSON."""
    bodies = read_table(spark, root, "request_bodies").select("body_id", "body")
    repaired = bodies.withColumn("repaired", F.replace(F.col("body"), F.lit("\\"), F.lit("")))
    return repaired.withColumn("parses", json_parses(F.col("repaired")))


def decrypt_responses(bodies: DataFrame, key: str = LOG_KEY, iv: str = LOG_IV, param: str = PARAM) -> DataFrame:
    """Add ``crypt`` (field ``crypt`` of the body) and the endpoint's ``response`` JSON.

    The body must be one JSON object and nothing else.
    """
    is_object = F.col("body").rlike(r"^[ \t\r\n]*\{") & json_parses(F.col("body"))
    crypt = F.when(is_object, F.from_json("body", "crypt string").getField("crypt"))
    plaintext = unseal(url_payload(F.col("crypt"), param), key, iv)
    return bodies.withColumn("crypt", crypt).withColumn(
        "response",
        F.to_json(F.struct(plaintext.alias("result")), {"ignoreNullFields": "false"}),
    )


def decrypt_endpoint_batch(spark: SparkSession, root: str, key: str = LOG_KEY, iv: str = LOG_IV) -> DataFrame:
    """Every logged decrypt request answered as the endpoint would."""
    bodies = read_table(spark, root, "request_bodies").where(F.col("route") == DECRYPT_ROUTE)
    return decrypt_responses(bodies, key, iv).select("body_id", "crypt", "response")


def echo_records(bodies: DataFrame) -> DataFrame:
    """Bind each body to ``(a string, b int, c boolean)`` with a status and the normalized JSON."""
    bound = bodies.withColumn("__r", bind_echo(F.col("body")))
    return bound.select(
        "*",
        F.col("__r.a").alias("a"),
        F.col("__r.b").alias("b"),
        F.col("__r.c").alias("c"),
        F.col("__r.status").alias("status"),
    ).drop("__r").withColumn(
        "json",
        F.when(
            F.col("status") == "ok",
            F.to_json(F.struct("a", "b", "c"), {"ignoreNullFields": "false"}),
        ),
    )


def echo_endpoint_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every echo request bound and written back normalized."""
    bodies = read_table(spark, root, "request_bodies").where(F.col("route") == ECHO_ROUTE)
    return echo_records(bodies).select("body_id", "a", "b", "c", "status", "json")


def request_body_load_job(
    spark: SparkSession, root: str, records: Mapping[str, Mapping[str, str]] = BODY_RECORDS, output: str | None = None
) -> DataFrame:
    """Load request bodies into typed columns, each bound to the record ``records`` gives its route.

    ``records`` maps a route to its fields and their types (string, int or boolean).  Written to
    ``output`` with a folder per status and record; :func:`read_loaded_bodies` reads one route's table.
    Bodies that do not fit keep their text there, for repair.
    """
    bodies = read_table(spark, root, "request_bodies").select("body_id", "route", "body")
    fields = list(dict.fromkeys(field for record in records.values() for field in record))
    return written(_bound(bodies, "body", records), output, "status", "record").select("body_id", "route", "status", *fields)


def _bound(bodies: DataFrame, text: str, records: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """The rows of the load's table: fields read from column ``text``, and the body itself if they can't be."""
    fields = dict.fromkeys(field for record in records.values() for field in record)
    return bodies.withColumn("__r", bind_by_route(F.col("route"), F.col(text), records)).select(
        "body_id", "route", F.when(F.col("__r.status") != "ok", F.col("body")).alias("rejected_body"),
        *[F.col(f"__r.{field}").alias(field) for field in fields], F.col("__r.status").alias("status"),
        F.when(F.col("__r.status") != "no_record", F.col("route")).alias("record"),
    )


def read_loaded_bodies(spark: SparkSession, output: str, route: str, record: Mapping[str, str]) -> DataFrame:
    """The typed table of one route: ``body_id`` and the fields of its record."""
    rows = spark.read.parquet(output).where((F.col("status") == "ok") & (F.col("record") == route))
    return rows.select("body_id", *record)


def malformed_body_recovery_job(
    spark: SparkSession, root: str, records: Mapping[str, Mapping[str, str]] = BODY_RECORDS, loaded: str | None = None
) -> DataFrame:
    """Load those malformed bodies that fit their record once every backslash is removed.

    ``loaded`` is the folder that :func:`request_body_load_job` has written; without one the load runs
    first.  Recovered rows are added to the typed table of their route, unless an earlier run has
    done so.  The quarantine keeps every body as it came.  Returns one row per malformed body with its
    repaired text, its fields and a status: 'recovered', 'bad_field' or 'malformed'.
    """
    if loaded is None:
        loaded = new_folder(spark, "results")
        request_body_load_job(spark, root, records, loaded)
    table = spark.read.schema(_bound(read_table(spark, root, "request_bodies"), "body", records).schema).parquet(loaded)
    malformed = table.where("status = 'malformed'").select("body_id", "route", F.col("rejected_body").alias("body"))
    repaired = malformed.withColumn("repaired", F.replace(F.col("body"), F.lit("\\"), F.lit("")))
    # One written result, so that what is added and what is returned are the same rows.
    bound = written(_bound(repaired, "repaired", records).drop("rejected_body").join(repaired.drop("route"), "body_id"))
    recovered = bound.where("status = 'ok'").join(table.where("status = 'ok'").select("body_id"), "body_id", "anti")
    rows = recovered.withColumn("rejected_body", F.lit(None).cast("string")).select(table.columns)
    rows.write.mode("append").partitionBy("status", "record").parquet(loaded)
    status = F.when(F.col("status") == "ok", "recovered").otherwise(F.col("status"))
    fields = dict.fromkeys(field for record in records.values() for field in record)
    return bound.select("body_id", "route", "repaired", status.alias("status"), *fields)


def request_body_outcomes(spark: SparkSession, root: str, key: str = LOG_KEY, iv: str = LOG_IV) -> DataFrame:
    """Request bodies counted by route and outcome."""
    bodies = read_table(spark, root, "request_bodies").select("body_id", "route", "body")
    echo = echo_records(bodies.where(F.col("route") == ECHO_ROUTE)).select(
        "route", F.col("status").alias("outcome")
    )
    decrypt = decrypt_responses(bodies.where(F.col("route") == DECRYPT_ROUTE), key, iv).select(
        "route",
        F.when(F.get_json_object("response", "$.result").isNotNull(), F.lit("decoded"))
        .otherwise(F.lit("no_result"))
        .alias("outcome"),
    )
    other = bodies.where(~F.col("route").isin(ECHO_ROUTE, DECRYPT_ROUTE)).select(
        "route", F.lit("ignored").alias("outcome")
    )
    return echo.unionByName(decrypt).unionByName(other).groupBy("route", "outcome").agg(
        F.count(F.lit(1)).alias("bodies")
    )
