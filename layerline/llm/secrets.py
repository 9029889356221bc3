"""Secret scans over all versions of files, kept in an incremental ledger.

Every version (one row of the input) is content-addressed by the digest of its text. The
ledger holds the findings of each pair of blob and rule version scanned so far. A run scans
only unseen pairs, one text per blob, and joins the findings back to every version.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.columns import bound
from layerline.session import configure, materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every leftmost non-overlapping match of ``pattern`` whose ``group`` has
    at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of service tokens, private keys, signed web tokens and passwords in URLs.
MORE_RULES = (
    Rule("service", r"(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]++@"),
)
RULES = BASE_RULES + MORE_RULES

RUN = 128
SPAN = "struct<start:int,kind_no:int,end:int>"
LEDGER = f"blob binary, rule_version string, spans array<{SPAN}>"


def rule_version(rules: tuple[Rule, ...]) -> str:
    """Names a set of rules by its content, so that any change of a rule scans every blob anew."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(rule: Rule, kind_no: int, text: Column) -> Column:
    """Spans of a rule's matches in code points, from the matches and the pieces between them.

    Places are summed up within runs of ``RUN`` matches and then over the runs, as an array that
    grows match by match would be copied each time.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    matches = F.zip_with(F.zip_with(found, measured, lambda f, m: F.struct(
        F.length(f).alias("size"), F.length(m).alias("measured"))), between, lambda m, b: F.struct(
        m["size"].alias("size"), m.measured.alias("measured"), F.length(b).alias("gap")))
    none = F.array().cast(f"array<{SPAN}>")
    after = lambda at, m: at + m.gap + F.coalesce(m["size"], F.lit(0))

    def spans_of(run: Column, at: Column) -> Column:
        def step(state: Column, m: Column) -> Column:
            span = F.struct((state.at + m.gap).alias("start"), F.lit(kind_no).alias("kind_no"), after(state.at, m).alias("end"))
            return F.struct(after(state.at, m).alias("at"), F.when(m.measured >= rule.least, F.concat(state.spans, F.array(span)))
                            .otherwise(state.spans).alias("spans"))

        return F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), step, lambda state: state.spans)

    def of_runs(runs: Column) -> Column:
        ends = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), after))
        starts = F.aggregate(ends, F.array(F.lit(0)), lambda so_far, n: F.concat(so_far, F.array(F.element_at(so_far, -1) + n)))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), spans_of))

    runs = bound(matches, lambda all_of: F.transform(
        F.sequence(F.lit(1), F.size(all_of), F.lit(RUN)), lambda first: F.slice(all_of, first, F.lit(RUN))))
    return F.when(text.rlike(rule.pattern), bound(runs, of_runs)).otherwise(none)


def scan_text(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of all rules, by start and then by the rules' order."""
    return F.sort_array(F.flatten(F.array(*[_spans(r, i, text) for i, r in enumerate(rules)])))


def scan_versions(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                  ) -> tuple[DataFrame, DataFrame]:
    """Scan new blobs and report on every version.

    ``docs`` has a doc_id per version and its text (null counts as empty). ``ledger``
    (blob, rule_version, spans) holds what earlier runs scanned, each blob once or more. Returns (versions,
    additions): doc_id and spans of each version, and the rows to append to the ledger.
    Rows with one doc_id but different texts are scanned as the versions they are; their
    spans are reported on each of their rows. No rows give no rows.
    """
    spark = configure(docs.sparkSession)
    version = rule_version(rules)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.col("text"), 256))
    versions = materialize(texts.select("doc_id", digest.alias("blob")))
    known = (ledger if ledger is not None else spark.createDataFrame([], LEDGER)).where(
        F.col("rule_version") == version).dropDuplicates(["blob"])
    unseen = (versions.groupBy("blob").agg(F.min("doc_id").alias("reader"))
              .join(known.select("blob"), "blob", "left_anti"))
    to_read = texts.join(unseen.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("reader")))
    additions = materialize(
        to_read.where(digest == F.col("blob")).select("blob", scan_text(F.col("text"), rules).alias("spans"))
        .dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rule_version"), "spans"))
    findings = known.unionByName(additions).where(F.size("spans") > 0).select("blob", "spans")
    report = versions.join(findings, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
    return report, additions


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s.kind_no), s.start.cast("string"), s.end.cast("string"))), ",")
