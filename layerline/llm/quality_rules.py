"""Quality rules whose strictness comes with a guarantee.

A rule rejects documents of which any signal (symbols, repeated lines, repeated words, word length)
exceeds its cutoff. The rules are ordered from the loosest to the strictest. Per stratum, they are
tested in this order on labelled good documents: an exact binomial test must prove that a rule
rejects at most a stated share of good documents. Testing stops at the first rule without proof, and
the last one proven is used. As the order is fixed beforehand, each test may use the whole error
probability of its stratum; only the number of strata needs correcting for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.session import configure, materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
# Cutoffs of each signal by rule, loosest rule first.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02),
    "dup_line_share": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "repeat_word_share": (0.45, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "mean_word_chars": (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
}
RULES = 7


def _repeated_words(windows: Column) -> Column:
    """Words inside windows of three that occur twice or more, from (hash, position) sorted by hash."""
    same = lambda a, b: F.coalesce(a.hash == b.hash, F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
    starts = F.sort_array(F.transform(repeated, lambda w: w.at))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, none, lambda s, at: F.struct(
        (at + 3).alias("end"), (s.n + at + 3 - F.greatest(s.end, at)).alias("n")), lambda s: s.n)


def text_signals(docs: DataFrame, *keep: str) -> DataFrame:
    """Word, symbol and repetition counts of whole texts, with doc_id and the ``keep`` columns.

    Words are runs of characters other than white space; a null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    split = docs.select(
        "doc_id", *keep, F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE_SPACE)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))))
    hashed = split.select(
        "doc_id", *keep, F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), F.sort_array(windows).alias("windows"))
    return hashed.select("doc_id", *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines",
                         F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    over = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbol_share": over("n_symbols", "word_chars"), "dup_line_share": over("n_dup_lines", "n_lines"),
            "repeat_word_share": over("n_repeat_words", "n_words"), "mean_word_chars": over("word_chars", "n_words")}


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms up to the mean; 1 beyond it."""
    first = F.struct((n * F.log1p(F.lit(-p))).alias("log"), F.exp(n * F.log1p(F.lit(-p))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.ln((n - i + 1) / i) + F.ln(F.lit(p / (1 - p)))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(steps, first, add, lambda s: s["sum"]))


def rules_passed() -> Column:
    """How many rules, from the loosest on, a document with these signals passes."""
    within = [sum(((F.col(signal) <= c).cast("int") for c in cuts), F.lit(0)) for signal, cuts in CUTOFFS.items()]
    return F.least(*within)


def certified_rules(good: DataFrame, max_false_rejection: float, confidence: float) -> DataFrame:
    """(stratum, certified): how many rules, from the loosest on, are proven to reject few good documents.

    ``good`` holds (stratum, passed) of labelled good documents. Strata with too few labels to prove
    anything have 0.
    """
    rejected = [F.count_if(F.col("passed") <= rule).alias(f"k{rule}") for rule in range(RULES)]
    strata = good.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    error = (1 - confidence) / F.greatest("strata", F.lit(1))
    proven = F.array(*[binomial_tail(F.col("n"), F.col(f"k{rule}"), max_false_rejection) <= error for rule in range(RULES)])
    stop = F.array_position(proven, F.lit(False))
    return (good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *rejected).crossJoin(F.broadcast(strata))
            .select("stratum", F.when(stop == 0, RULES).otherwise(stop - 1).cast("int").alias("certified")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Judge every document by base rules and by the strictest rule certified for its stratum.

    ``labels`` (doc_id, quality 0 or 1) is the holdout. Base rules reject texts under 50 words
    or with over half of their words in repeated windows. Returns doc_id, the signals,
    base_failed, kept and certified (rules in force). A null text has no words and fails. A null
    stratum is a stratum. Ties with a cutoff are kept; repeated rows are judged alike; without
    labels only the base rules hold; no rows give no rows.
    """
    configure(docs.sparkSession)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    signals = text_signals(docs.select("doc_id", "text", F.col(stratum).alias("stratum")), "stratum")
    signals = signals.withColumn("base_failed", base_failed).withColumns(_shares())
    signals = materialize(signals.withColumn("passed", rules_passed()))
    holdout = labels.where("quality = 1").select("doc_id").distinct()
    good = signals.where(~F.col("base_failed")).join(holdout, "doc_id", "left_semi")
    rules = materialize(certified_rules(good, max_false_rejection, confidence).withColumnRenamed("stratum", "of"))
    judged = signals.join(rules, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn(
        "certified", F.coalesce("certified", F.lit(0)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("passed") >= F.col("certified"))).alias("kept"), *CUTOFFS, "certified")
