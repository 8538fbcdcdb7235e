"""Scan every version of every file for secrets, each content once.

Contents are addressed by their SHA-256 (a *blob*), and a ledger in Parquet
keeps which blob was scanned with which version of which rule, and what was
found.  A scan reads only blobs that lack a current rule, appends their
findings, and joins the ledger back to all paths that hold the blob.  Changing
one rule's version rescans with that rule alone.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``value`` has ``shortest`` characters
    or more."""

    kind: str
    version: int
    pattern: str
    value: int
    shortest: int

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


# A private key goes on to its end line, if that is the next marker.
_TO_KEY_END = r"(?:[^-]++|-(?!----))*+-{5,}+END [A-Z ]{0,40}PRIVATE KEY-----"
# Without one, header fields and long runs of base64 belong to it, and the run
# after them, which may be a short last line.  Line ends may be escaped.
_BREAK = r"(?:[\s\"'`>|,;#*+-]|\\++[nrt]?+)++"
_KEY_LINES = (rf"(?:{_BREAK}[A-Z][A-Za-z0-9-]{{2,40}}+:[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
              rf"(?:{_BREAK}[A-Za-z0-9+/=]++)?+")

RULES = (
    Rule("assign", 1, r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}+", 0, 24),
    Rule("private_key", 2, rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{_TO_KEY_END}|{_KEY_LINES})?+", 0, 1),
    Rule("hosting_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)

SPANS = "array<struct<start: int, end: int, kind: string, version: int>>"
LEDGER = f"blob binary, rules array<string>, findings {SPANS}"


def find_secrets(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of ``versions`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``blob`` and ``findings``, an
    array of ``start, rule, end, kind`` ordered by start and then by ``rule``, the
    place in ``rules``; positions count characters, end exclusive.  Matches of one
    rule never overlap, those of different rules may.

    A null text is empty.  Repeated rows and rows without ``doc_id`` keep their
    rows.  Other columns are ignored.  ``ledger_path`` is made if it is absent.
    """
    scanned = scan(versions, ledger_path, rules)
    return _addressed(versions.select("doc_id", "text")).drop("text").join(scanned, "blob", "left")


def redact_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``.

    ``n_chars``, where there is such a column, follows the new text.  All other
    columns, and rows without secrets, stay as they are.
    """
    scanned = scan(docs, ledger_path, rules).where(F.size("findings") > 0)
    held = docs.select(F.struct("*").alias("row"), _blob(F.col("text")).alias("blob")).join(scanned, "blob", "left")
    held = held.withColumn("new", F.when(F.col("findings").isNotNull(), _without(F.col("row.text"), F.col("findings"), mark)))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return held.select(*(F.coalesce(*([new[c]] if c in new else []), F.col("row").getField(c)).alias(c) for c in docs.columns))


def scan(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with the contents of ``versions``.

    Returns ``blob, findings`` of the current ``rules`` for every blob in the
    ledger.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_path)
    current = F.array(*(F.lit(r.key) for r in rules))
    seen = (spark.read.schema(LEDGER).parquet(ledger_path).groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen")))
    files = _addressed(versions.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("path"), "text"))
    # One path of each blob that lacks a rule.  Few such blobs are broadcast,
    # and then no text is shuffled.
    unseen = (files.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
              .withColumn("due", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("due") > 0).select("blob", "path", "due"))
    (files.join(unseen, ["blob", "path"])
     .select("blob", F.col("due").alias("rules"), _findings(F.col("text"), F.col("due"), rules).alias("findings"))
     .write.mode("append").parquet(ledger_path))
    # A blob may have rows of several scans, of repeated paths and of rules
    # that have changed since.
    number = F.create_map(*(x for k, r in enumerate(rules) for x in (F.lit(r.key), F.lit(k))))

    def key(x: Column) -> Column:
        return F.concat_ws("/", x["kind"], x["version"])

    valid = F.transform(
        F.filter("findings", lambda x: key(x).isin(*(r.key for r in rules))),
        lambda x: F.struct(x["start"].alias("start"), number[key(x)].alias("rule"), x["end"].alias("end"),
                           x["kind"].alias("kind")))
    return (spark.read.schema(LEDGER).parquet(ledger_path).select("blob", valid.alias("findings")).groupBy("blob")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _addressed(files: DataFrame) -> DataFrame:
    return files.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", _blob(F.col("text")))


def _findings(text: Column, due: Column, rules: tuple[Rule, ...]) -> Column:
    found = [F.when(F.array_contains(due, r.key), _spans(text, r)).otherwise(_none()) for r in rules]
    return F.concat(*found)


def _none() -> Column:
    return F.array().cast(SPANS)


def _spans(text: Column, rule: Rule) -> Column:
    """Positions of a rule's matches: the text is split at the matches, so a
    match starts after all the pieces and matches before it."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(matches, lambda x: F.length(x)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), lambda x: F.length(x)).alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"), F.lit(rule.kind).alias("kind"),
                        F.lit(rule.version).alias("version"))
        # The last gap has no match after it.
        spans = F.when(x["value"] >= rule.shortest, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), _none().alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(sizes, start, step, lambda s: s["spans"])).otherwise(_none())


def _without(text: Column, findings: Column, mark: str) -> Column:
    """The text with overlapping findings merged and replaced by ``mark``."""
    def step(state: Column, x: Column) -> Column:
        new = x["start"] >= state["at"]
        before = F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(new, F.concat(state["parts"], F.array(before))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(findings, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
