"""Secrets in documents: known formats and strings that look random.

Known formats are found by pattern. Beyond them, every long string with a letter
takes a battery of randomness tests under the encoding that it seems to use: a
chi-squared test of its alphabet, a runs test and a test of serial correlation.
Combined, they say how well the string fits a random key. Ordinary names seldom
fit, and long ones hardly ever. Among strings of similar length, those that fit
best are reported, as many as keep the expected share of ordinary names among
them below a bound (Benjamini and Hochberg).

Everything runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.bound import let

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Upper ends of the length classes of random strings; longer ones form the last class.
LENGTHS = (27, 39, 63)

#: For each length class, the chance that an ordinary name reaches a p-value of p is at most this number
#: over p. Set above what 60,000 identifiers and paths of Python's standard library showed.
CHANCE_FITS = (0.002, 0.0004, 0.0002, 0.0001)

#: Most of the reported strings that may be ordinary names.
FALSE_SHARE = 0.05

# Letters stand by how common they are in words, so that words crowd at one end of their alphabet.
LOWER, DIGITS = "etaoinsrhldcumfpgwybvkxjqz", "0123456789"
UPPER = LOWER.upper()
ENCODINGS = [
    (r"^[a-z]+$", LOWER), (r"^[A-Z]+$", UPPER), (r"^[A-Za-z]+$", LOWER + UPPER), (r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"), (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[A-Z0-9]+$", UPPER + DIGITS), (r"^[a-z0-9]+$", LOWER + DIGITS), (r"^[A-Za-z0-9]+$", LOWER + UPPER + DIGITS),
    (r"^[A-Za-z0-9_-]+$", LOWER + UPPER + DIGITS + "-_"),
]
BASE64 = LOWER + UPPER + DIGITS + "+/"
BINS = 4

_SPAN = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of a pattern as start, end (code points) and the value of a group."""
    def placed(found: Column) -> Column:
        between = F.split(text, pattern)
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return let(F.struct(between.alias("between"), values.alias("values")), lambda x: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
            lambda acc, i: let(acc["at"] + F.length(F.get(x["between"], i)), lambda start: F.struct(
                (start + F.length(F.get(found, i))).alias("at"),
                F.concat(acc["spans"], F.array(F.struct(
                    start.alias("start"), (start + F.length(F.get(found, i))).alias("end"),
                    F.get(x["values"], i).alias("value")))).alias("spans"))),
            lambda acc: acc["spans"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(_SPAN)))


def _above(z: Column) -> Column:
    """Chance that a standard normal number exceeds z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(z * 1.5976 + F.pow(z, 3) * 0.07056, F.lit(200.0))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def randomness(value: Column) -> Column:
    """Combined p-value of the battery: low when the string is unlikely to be a random key."""
    alphabet = F.lit(BASE64)
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def battery(x: Column) -> Column:
        v, k, n = x["v"], x["k"], F.size(x["v"])
        # Expected numbers follow from how many letters fall into each bin.
        first = lambda b: F.ceil(b * k / BINS)
        chi = _sum(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: let(
            (first(b + 1) - first(b)) * n / k,
            lambda want: F.pow(F.size(F.filter(v, lambda y: F.floor(y * BINS / k) == b)) - want, 2) / want)))
        spread = 2 / (9.0 * (BINS - 1))
        uniform = _above((F.pow(chi / (BINS - 1), 1 / 3) - (1 - spread)) / spread**0.5)

        low = F.size(F.filter(v, lambda y: y * 2 < k)).cast("double")
        turns = F.size(F.filter(F.sequence(F.lit(1), n - 1), lambda i: (F.get(v, i) * 2 < k) != (F.get(v, i - 1) * 2 < k)))
        runs = let(2 * low * (n - low) / n + 1, lambda mean: F.when(mean <= 2, F.lit(1e-6)).otherwise(F.least(F.lit(1.0), 2 * _above(
            F.abs(turns + 1 - mean) / F.sqrt((mean - 1) * (mean - 2) / (n - 1))))))

        def serial(mean: Column) -> Column:
            around = _sum(F.transform(v, lambda y: F.pow(y - mean, 2)))
            along = _sum(F.transform(F.sequence(F.lit(1), n - 1), lambda i: (F.get(v, i) - mean) * (F.get(v, i - 1) - mean)))
            return F.when(around == 0, F.lit(1e-6)).otherwise(
                F.least(F.lit(1.0), 2 * _above(F.abs(along / around * F.sqrt(n) + 1 / F.sqrt(n)))))

        total = -F.log(F.greatest(uniform, F.lit(1e-30))) - F.log(F.greatest(runs, F.lit(1e-30))) \
            - F.log(F.greatest(let(_sum(v) / n, serial), F.lit(1e-30)))
        return let(total, lambda t: F.exp(-t) * (1 + t + t * t / 2))

    return let(alphabet, lambda a: let(F.struct(
        F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: (F.instr(a, F.substr(value, i, F.lit(1))) - 1).cast("double")).alias("v"),
        F.length(a).cast("double").alias("k")), battery))


def _length_class(size: Column) -> Column:
    out = F.lit(len(LENGTHS))
    for i, most in reversed(list(enumerate(LENGTHS))):
        out = F.when(size <= most, i).otherwise(out)
    return out


def _level(p: Column) -> Column:
    """p-values on a scale of whole numbers, ten to a factor of e, so that they can be counted."""
    return F.floor(-F.log(F.greatest(p, F.lit(1e-40))) * 10).cast("int")


def scan(text: Column) -> Column:
    """Spans of the known formats, and other long strings with their length class and level."""
    text = F.coalesce(text, F.lit(""))
    plain = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    known = let(text, lambda t: F.concat(
        plain(F.filter(_matches(t, ASSIGN, 1), lambda s: F.length(s["value"]) >= 6), 0),
        plain(_matches(t, ACCESS), 1), plain(_matches(t, HEX), 2)))
    opaque = let(text, lambda t: F.transform(F.filter(_matches(t, OPAQUE), lambda s: s["value"].rlike("[A-Za-z]")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _length_class(F.length(s["value"])).alias("length_class"),
        _level(randomness(s["value"])).alias("level"))))
    return F.struct(known.alias("known"), opaque.alias("opaque"))


def ordinary_levels(scanned: DataFrame) -> list[int]:
    """For each length class, the level from which strings count as ordinary.

    ``scanned`` has the column found, made by ``scan``. Only counts per class
    and level reach the driver, a few hundred rows at any size.
    """
    counts = scanned.select(F.explode("found.opaque").alias("s")).groupBy("s.length_class", "s.level").count().collect()
    out = []
    for i, chance in enumerate(CHANCE_FITS):
        own = sorted((r.level, r["count"]) for r in counts if r.length_class == i)
        total, reported, cut = sum(n for _, n in own), 0, 0
        for level, n in own:
            reported += n
            if total * chance * math.exp((level + 1) / 10) <= FALSE_SHARE * reported:
                cut = level + 1
        out.append(cut)
    return out


def _spans(found: Column, cuts: list[int]) -> Column:
    """All spans by start, then kind. A random string that meets a known span is left out."""
    def random(known: Column) -> Column:
        free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        hidden = F.filter(found["opaque"], lambda s: (s["level"] < F.get(F.array(*map(F.lit, cuts)), s["length_class"])) & free(s))
        return F.transform(hidden, lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end")))

    return let(found["known"], lambda known: F.array_sort(F.concat(known, random(known))))


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document: kind (place in KINDS), start and end in code points.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no spans. Repeated rows and null ids pass through.
    """
    ws = tables.Workspace(docs.sparkSession, "secrets")
    scanned = ws.store(docs.select("doc_id", scan(F.col("text")).alias("found")), "scanned")
    return scanned.select("doc_id", _spans(F.col("found"), ordinary_levels(scanned)).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced; a text without secrets stays as it is."""
    ws = tables.Workspace(docs.sparkSession, "secrets")
    # The rows are kept beside what was found in them, so that each text is scanned once.
    scanned = ws.store(docs.select(F.struct(*docs.columns).alias("doc"), scan(F.col("text")).alias("found")), "scanned")
    cuts = ordinary_levels(scanned)

    def masked(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        # Spans of different kinds may overlap; what is masked already is not masked twice.
        step = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"), F.when(s["start"] < acc["at"], acc["text"]).otherwise(F.concat(
                acc["text"], F.substr("doc.text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).alias("text")))
        end = lambda acc: F.concat(acc["text"], F.substr("doc.text", acc["at"] + 1))
        return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(F.col("doc.text"))

    return scanned.select(*[let(_spans(F.col("found"), cuts), masked).alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts and a digest of the known formats, and every span."""
    found = secret_spans(tables.documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
