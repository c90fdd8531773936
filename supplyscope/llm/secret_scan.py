"""Secret scan over versioned texts with a ledger of what was scanned before.

A text is addressed by its SHA-256, so a version that occurs under many paths,
or again in a later run, is one blob.  The ledger holds, per blob, the rules (a
kind and its version) it was scanned with and what they found.  A run scans only
blobs with a rule the ledger lacks, appends to the ledger, and joins the stored
findings back to every path.  Raising a rule's version makes it run again.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import new_folder, read_table, text_or_empty
from supplyscope.sources.storage import path_exists

Span = tuple[int, int]
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS}"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[^-]+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?")
HOST_TOKEN = re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|xox[abprs]-[A-Za-z0-9-]{20,})")
WEB_TOKEN = re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{20,}")


def _assignments(text: str) -> Iterator[Span]:
    # A match that is too short still uses up its characters, so length is tested afterwards.
    if "=" in text or ":" in text:
        yield from (m.span() for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 8)


def _matches(pattern: re.Pattern, *needed: str) -> Callable[[str], Iterable[Span]]:
    """Spans of ``pattern``, which can only match where one of the ``needed`` strings occurs."""
    return lambda text: (m.span() for m in pattern.finditer(text)) if any(n in text for n in needed) else ()


@dataclass(frozen=True)
class Rule:
    """One kind of secret.  Findings at the same start are ordered by ``rank``."""

    kind: str
    version: int
    rank: int
    find: Callable[[str], Iterable[Span]]

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, 0, _assignments),
    Rule("access", 1, 1, _matches(ACCESS_KEY, "AKIA")),
    Rule("hex", 1, 2, _matches(HEX_RUN, "")),
)
RULES = BASE_RULES + (
    Rule("private_key", 1, 3, _matches(PRIVATE_KEY, "-----BEGIN ")),
    Rule("host_token", 1, 4, _matches(HOST_TOKEN, "_", "xox")),
    Rule("web_token", 1, 5, _matches(WEB_TOKEN, "eyJ")),
)


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[dict]:
    """All findings of ``rules`` in ``text``, by start and then by rank."""
    found = [(start, r.rank, end, r.kind) for r in rules for start, end in r.find(text)]
    return [dict(zip(("start", "rank", "end", "kind"), f)) for f in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame], rules: Sequence[Rule]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        findings = [find_secrets(t, [r for r in rules if r.key in todo]) for t, todo in zip(batch["text"], map(set, batch["rules"]))]
        yield pd.DataFrame({"blob": batch["blob"], "rules": batch["rules"], "findings": findings})


def scan_versions(versions: DataFrame, path: str, text: str, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Bring the ledger folder up to date with ``versions`` and return the findings per row.

    Returns the ``path`` column, ``blob`` and ``findings`` (an array, empty if
    nothing was found), one row per row of ``versions``: repeated paths stay and
    null paths keep their findings.  A null text is the empty text.  Other
    columns, whatever their names, are not read.
    """
    spark = versions.sparkSession
    contents = versions.select(F.col(path).alias("path"), text_or_empty(text).alias("text"))
    contents = contents.withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    todo = contents.select("blob", "text").dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
        seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        pending = contents.select("blob").distinct().join(seen, "blob", "left")
        pending = pending.select("blob", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        todo = contents.select("blob", "text").join(pending.where(F.size("rules") > 0), "blob").dropDuplicates(["blob"])
    else:
        todo = todo.withColumn("rules", wanted)
    scanned = todo.select("blob", "text", "rules").mapInPandas(lambda batches: _scan(batches, rules), LEDGER_SCHEMA)
    scanned.write.mode("append").parquet(ledger)

    current = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("findings") > 0)
    # A blob has one ledger row per run that added rules; newer versions of a kind replace older ones.
    # Runs at the same time may both have added it, with the same findings.
    found = current.select("blob", F.filter("rules", lambda r: F.array_contains(wanted, r)).alias("rules"), "findings")
    kinds = F.transform("rules", lambda r: F.substring_index(r, "@", 1))
    found = found.select("blob", F.filter("findings", lambda f: F.array_contains(kinds, f["kind"])).alias("findings"))
    found = found.groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    paths = contents.select("path", "blob")
    result = paths.join(found, "blob", "left")
    return result.select(F.col("path").alias(path), "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def merged(spans: Iterable[Span]) -> list[Span]:
    """``spans`` with overlapping and touching ones made one, the last first."""
    runs: list[Span] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs[::-1]


def redacted(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``n_chars`` and others) with each secret in its texts replaced by ``placeholder``.

    ``n_chars`` follows the new text.  Documents without secrets stay as they are.
    """

    def runs(findings: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "length": e - s} for s, e in merged((f["start"], f["end"]) for f in own)] for own in findings], dtype=object)

    found = scan_versions(docs, "doc_id", "text", ledger, rules).where(F.size("findings") > 0)
    found = found.dropDuplicates(["blob"]).select(
        F.col("blob").alias("blob of the text"),
        F.pandas_udf(runs, "array<struct<start:int,length:int>>")("findings").alias("runs in the text"),
    )
    joined = docs.join(found, F.unhex(F.sha2(text_or_empty(), 256)) == F.col("blob of the text"), "left")
    # The last run goes first, so that the places of the others stay right.
    hidden = F.aggregate("runs in the text", F.col("text"), lambda t, r: F.overlay(t, F.lit(placeholder), r["start"] + 1, r["length"]))
    dirty = F.col("runs in the text").isNotNull()
    new = {"text": F.when(dirty, hidden).otherwise(F.col("text"))}
    new["n_chars"] = F.when(dirty, F.length(new["text"])).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(*docs.columns)


def _joined(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per base kind, a digest of the base spans, and all spans."""
    found = scan_versions(read_table(spark, folder, "documents"), "doc_id", "text", new_folder(spark, "blob-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(
        "doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )
