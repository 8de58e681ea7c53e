"""Quality rules whose failures are kept as bits.

Each rule is evaluated once per document. The ledger keeps what was measured
and one bit for every rule that failed, so policies can be changed, compared
and audited later without reading a text again. Everything runs as column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.bound import let

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5


class Rule(NamedTuple):
    name: str
    fails: Callable[[], Column]


#: A rule's place is its bit; add new rules at the end.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_words", lambda: F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") * 2 > F.col("n_lines")),
    Rule("symbols", lambda: F.col("n_symbols") * 100 > F.col("word_chars") * 10),
    Rule("capitals", lambda: F.col("n_capitals") * 100 > F.col("word_chars") * 50),
    Rule("short_words", lambda: F.col("word_chars") < F.col("n_words") * 2),
    Rule("long_words", lambda: F.col("word_chars") > F.col("n_words") * 15),
)


def mask(*names: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in names)


#: Versions of what rejects a document.
POLICIES = {
    "base": mask("few_words", "repeated_words"),
    "v1": mask("few_words", "repeated_words", "repeated_lines", "symbols", "capitals", "short_words", "long_words"),
}


def _repeated(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in the text."""
    grams = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, WINDOW)))),
                    1, F.size(words) - (WINDOW - 1))

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(
            (F.get(o, k - 1)["g"] == x["g"]), F.lit(False)) | F.coalesce(F.get(o, k + 1)["g"] == x["g"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # A window adds the words up to the next repeated window, and never more than its own.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, x: a + x))

    some = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def _without(text: Column, letters: str) -> Column:
    return F.length(F.translate(text, letters, ""))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, what was measured, and failures, the bits of the rules that failed.

    Words are runs without blanks. ``docs`` needs doc_id and text; other columns
    are ignored. A null text counts as empty, which fails the first rule only.
    Repeated rows and null ids pass through.
    """
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    whole = F.length(text)
    measured = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated"))).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _without(text, BLANKS).cast("long").alias("word_chars"),
        (whole - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (whole - _without(text, CAPITALS)).cast("long").alias("n_capitals"))
    measured = measured.select(
        "doc_id", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"), F.col("lines.n").cast("long").alias("n_lines"), "n_capitals")
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failures", bits)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablations(ledgered: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    used = F.col("failures").bitwiseAND(F.lit(POLICIES[policy]))
    counts = ledgered.groupBy(used.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if POLICIES[policy] >> i & 1))
    return counts.select(F.explode(rules).alias("r"), "bits", "n").groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules on all documents."""
    return ledger(tables.documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
