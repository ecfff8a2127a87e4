"""Secret scan with a ledger of text versions, in DataFrame operations only.

Each text is addressed by its content.  The ledger remembers which rules have run on which text,
so a text is scanned once per rule however many documents, or later versions of them, hold it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups.

    Raise ``version`` when the pattern changes, and the rule runs again on texts scanned before.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
#: Shorter runs of these two can only fail, so the least length stands in the pattern.
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, SIGNED_TOKEN)


def _hits(rule: Rule) -> Column:
    """The texts between matches and the matches themselves, in order; null without a match."""
    pieces = F.split("text", rule.pattern, -1)
    found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    long_enough = F.length(F.regexp_extract("hit.found", rule.pattern, rule.group)) >= rule.least
    return F.when(
        F.array_contains("due", rule.id) & F.col("text").rlike(rule.pattern),
        F.struct(F.lit(rule.id).alias("rule"), F.lit(rule.kind).alias("kind"), F.arrays_zip(pieces.alias("gap"), found.alias("found")).alias("hits")),
    ), F.when(F.col("rule") == rule.id, long_enough)


def _spans(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob_id, rule, kind, start, end`` in code points for every match of the rules in ``due``."""
    from pyspark.sql import Window

    scans, tests = zip(*map(_hits, rules))
    hits = (
        blobs.select("blob_id", F.explode(F.filter(F.array(*scans), lambda x: x.isNotNull())).alias("scan"))
        .select("blob_id", "scan.rule", "scan.kind", F.posexplode("scan.hits").alias("at", "hit"))
    )
    so_far = Window.partitionBy("blob_id", "rule").orderBy("at")
    gap, length = F.length("hit.gap").cast("long"), F.coalesce(F.length("hit.found"), F.lit(0)).cast("long")
    end = F.sum(gap + length).over(so_far)
    return (
        hits.withColumn("end", end).withColumn("start", F.col("end") - length)
        .where(F.col("hit.found").isNotNull() & F.coalesce(*tests))
        .select("blob_id", "rule", "kind", "start", "end")
    )


def read_ledger(spark: SparkSession, ledger: str) -> tuple[DataFrame, DataFrame]:
    """The ledger's scans (``blob_id, rule``) and findings (``blob_id, rule, kind, start, end``)."""
    return (
        spark.read.schema("blob_id string, rule string").parquet(f"{ledger}/scans"),
        spark.read.schema("blob_id string, rule string, kind string, start long, end long").parquet(f"{ledger}/findings"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan texts for secrets and join the findings back to every path that holds them.

    ``versions`` has ``path`` (any type) and ``text``: every version of every document to cover.
    ``ledger`` is a folder that this function creates and adds to.  Findings are written before the
    scan is noted, so a run that fails is repeated by the next one; repeated findings count once.

    Returns a row per row of ``versions``: ``path``, ``blob_id`` (SHA-256 of the text) and
    ``findings``, an array of ``(start, rank, end, kind)`` in order, empty if there are none.
    Null texts count as empty.  Offsets count code points; ``end`` is exclusive.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob_id", F.sha2("text", 256))
    ids = [rule.id for rule in rules]
    blobs = texts.groupBy("blob_id").agg(F.first("text").alias("text"))
    if _exists(spark, f"{ledger}/scans/_SUCCESS"):
        seen = read_ledger(spark, ledger)[0].where(F.col("rule").isin(ids)).groupBy("blob_id").agg(F.collect_set("rule").alias("seen"))
        due = F.array_except(F.array(*map(F.lit, ids)), F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob_id", "left").withColumn("due", due).where(F.size("due") > 0)
        noted = saved(blobs.select("blob_id", "due"))
    else:
        blobs = blobs.withColumn("due", F.array(*map(F.lit, ids)))
        noted = texts.select("blob_id", F.array(*map(F.lit, ids)).alias("due")).distinct()
    _spans(blobs, rules).write.mode("append").parquet(f"{ledger}/findings")
    noted.select("blob_id", F.explode("due").alias("rule")).write.mode("append").parquet(f"{ledger}/scans")

    rank = reduce(lambda rest, x: F.when(F.col("kind") == x[1].kind, x[0]).otherwise(rest), enumerate(rules), F.lit(len(rules)))
    found = saved(
        read_ledger(spark, ledger)[1].where(F.col("rule").isin(ids))
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("findings"))
    )
    none = F.array().cast(found.schema["findings"].dataType)
    return texts.select("path", "blob_id").join(found, "blob_id", "left").select("path", "blob_id", F.coalesce("findings", none).alias("findings"))
