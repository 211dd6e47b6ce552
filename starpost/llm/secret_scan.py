"""Secrets in documents, scanned once per content by means of a ledger.

The ledger is a table of contents (named by their SHA-256) with the rule
versions that were applied to each and what they found.  A scan takes any
number of stored versions of documents, applies to each distinct content only
the rule versions that it hasn't seen, appends the findings, and joins them
back to all documents with that content.  Everything runs as SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.session import stage, work_path


class Rule(NamedTuple):
    """A pattern whose match counts when group ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Kinds in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1))

LEDGER_SETTING = "spark.starpost.secrets.ledger"

_FINDINGS = "array<struct<start:int, place:int, kind:string, until:int>>"
_LEDGER = f"blob string, rules array<string>, findings {_FINDINGS}"


def _spans(rule: Rule, place: int) -> Column:
    """Findings of one rule in ``text``: the pieces between the matches tell where each match starts."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    parts = F.zip_with(F.split("text", rule.pattern, -1), F.arrays_zip(
        F.transform(matches, F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, rule.group), F.length).alias("value")),
        lambda before, match: F.struct(F.length(before).alias("before"), match["size"].alias("size"),
                                       match["value"].alias("value")))
    walked = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_FINDINGS})").alias("found")),
        lambda so_far, m: F.struct(
            (so_far["at"] + m["before"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["value"] >= rule.least, F.concat(so_far["found"], F.array(F.struct(
                (so_far["at"] + m["before"]).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
                (so_far["at"] + m["before"] + m["size"]).alias("until")))))
            .otherwise(so_far["found"]).alias("found")),
        lambda end: end["found"])
    return F.when(F.col("text").rlike(rule.pattern), walked).otherwise(F.expr(f"cast(array() as {_FINDINGS})"))


def ledger_folder(spark: SparkSession) -> str:
    """Folder of the ledger that the session setting ``spark.starpost.secrets.ledger`` names.

    Jobs that share it scan only texts that none of them has seen.  Without the setting, each run starts a new one."""
    return spark.conf.get(LEDGER_SETTING, None) or work_path(spark, "secret-ledger")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_findings(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  into: str = "findings") -> DataFrame:
    """All rows and columns with a column ``into``: the secrets in ``text``, in order of their start.

    ``ledger`` is the folder of the ledger table; it is made when missing and
    grows by the contents and rule versions that are new.  A finding has
    ``start`` and ``until`` (code points, the end is exclusive), ``kind`` and
    ``place`` (the rule's place in the list).  Null texts count as empty.  A
    column that already has the name ``into`` is replaced.
    """
    spark = documents.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    text = F.coalesce("text", F.lit(""))
    known = (spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob")
             .agg(F.flatten(F.collect_set("rules")).alias("seen")))
    current = F.array(*(F.lit(r.key) for r in rules))
    pending = (documents.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
               .groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left")
               .withColumn("rules", F.array_except(current, F.coalesce("seen", F.expr("cast(array() as array<string>)"))))
               .where(F.size("rules") > 0))
    found = F.concat(*(F.when(F.array_contains("rules", r.key), _spans(r, place))
                       .otherwise(F.expr(f"cast(array() as {_FINDINGS})")) for place, r in enumerate(rules)))
    pending.select("blob", "rules", found.alias("findings")).write.mode("append").parquet(ledger)

    kinds = F.array(*(F.lit(r.kind) for r in rules))
    held = stage(spark.read.schema(_LEDGER).parquet(ledger)
                 .where((F.size("findings") > 0) & F.arrays_overlap("rules", current))
                 .select("blob", F.explode("findings").alias("found"), "rules")
                 .where(F.exists("rules", lambda key: F.array_contains(current, key)
                                 & (F.substring_index(key, "@", 1) == F.col("found.kind")))
                        & F.array_contains(kinds, F.col("found.kind")))
                 .groupBy("blob").agg(F.array_sort(F.collect_set("found")).alias("findings")), "secrets", "held")
    blob = free_name(documents, "_blob")
    return (documents.drop(into).withColumn(blob, F.sha2(text, 256))
            .join(held.withColumnsRenamed({"blob": blob, "findings": into}), blob, "left").drop(blob)
            .withColumn(into, F.coalesce(into, F.expr(f"cast(array() as {_FINDINGS})"))))


def span_list(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["until"])), ",")


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, or run of overlapping spans, replaced by ``mark``."""
    walked = F.aggregate(
        findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, f: F.struct(
            F.greatest(done["at"], f["until"]).alias("at"),
            F.when(f["start"] < done["at"], done["text"]).otherwise(
                F.concat(done["text"], F.substring(text, done["at"] + 1, f["start"] - done["at"]), F.lit(mark)))
            .alias("text")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, walked).otherwise(text)
