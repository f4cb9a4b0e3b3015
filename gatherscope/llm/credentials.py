"""Find credentials in every version of every text, scanning each distinct text once.

Texts are addressed by their content: a blob's key is its SHA-256.  A ledger
folder remembers which blobs were scanned under which version of the rules, and
what was found.  A run scans only blobs that the ledger lacks for its rules,
adds them, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the least length that its last group must have.
BASE_RULES = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"()(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"()([0-9a-f]{24,})", 24),
)
EXTRA_RULES = (("private_key", r"()(-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----)", 1),)
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rules_version(rules: tuple) -> str:
    """A short name that changes with the rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    """Positions of a rule's matches, leftmost and not overlapping, those with a short last group dropped.

    Splitting at the pattern gives the text between matches, so that running
    lengths yield each match's place.
    """
    between = F.transform(F.split(text, pattern), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
    sizes = F.arrays_zip(
        F.slice(between, 1, F.size(matches)).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(values, F.length).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")
        )
        kept = F.when(match["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    found = F.aggregate(sizes, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def scan_blobs(blobs: DataFrame, rules: tuple) -> DataFrame:
    """blob and spans (start, rank, kind, end; in code points) for (blob, body) rows."""
    found = [_spans(F.col("body"), rank, *rule) for rank, rule in enumerate(rules)]
    return blobs.select("blob", F.array_sort(F.concat(*found)).alias("spans"))


def find_secrets(versions: DataFrame, ledger: str, rules: tuple = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """doc_id, blob and spans for every row of ``versions`` (doc_id, text).

    ``ledger`` is a folder that all executors share; it is created by the first run
    and only added to.  Null texts count as empty and have no spans.  Rows may
    repeat a doc_id (its history) or a text.
    """
    spark = versions.sparkSession
    body = F.coalesce("text", F.lit(""))
    keyed = versions.select("doc_id", F.sha2(body, 256).alias("blob"))
    carriers = keyed.groupBy("blob").agg(F.min("doc_id").alias("carrier"))
    scanned = f"{ledger.rstrip('/')}/rules={rules_version(rules)}"
    schema = f"blob string, spans {SPAN}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(scanned)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        carriers = carriers.join(spark.read.schema(schema).parquet(scanned), "blob", "left_anti")
    bodies = versions.select("doc_id", F.sha2(body, 256).alias("blob"), body.alias("body"))
    carriers = carriers.withColumnRenamed("blob", "wanted")
    unseen = bodies.join(
        carriers, (F.col("blob") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("carrier")), "left_semi"
    )
    scan_blobs(unseen, rules).dropDuplicates(["blob"]).write.mode("append").parquet(scanned)
    findings = spark.read.schema(schema).parquet(scanned).where(F.size("spans") > 0).dropDuplicates(["blob"])
    return keyed.join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPAN)).alias("spans")
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.array_size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
