"""The raw-to-matrix film recipes: join side ratings, impute, flag, log, encode
lists, dates and text, then fill and scale every feature to [0, 1].

A recipe is fitted in a handful of aggregate jobs whose state is small
(means, modes, capped vocabularies, category levels, ranges) and then applied
as one projection per film. Per-row work runs before the de-duplication by id,
so the shuffle carries numeric features instead of multi-kilobyte list text.

Presets:

- ``log`` (default): side ratings, flags, log1p on skewed amounts and short
  text lengths, list sizes, all genres and the top-k tokens of the other
  lists, language indicators, release date parts, overview lengths raw.
- ``raw``: as ``log``, but only popularity2, budget and popularity logged.
- ``basic``: flags, full multi-hot of genres, countries and spoken languages,
  year and month indicators, language indicators, raw amounts, no logs.
- ``counts``: ``basic``'s multi-hots plus all seven list sizes, date parts,
  text lengths, with each amount logged by the transform that leaves it least
  skewed.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.dates import date_parts, parse_mixed_date, parse_short_date
from reelframe.functions.lists import LIST_FIELDS, TOP_K, parse_records, plain_records, record_tokens
from reelframe.functions.numeric import TRANSFORMS, log1p_safe, ln_positive
from reelframe.functions.text import text_length, word_count
from reelframe.operators.clean import fit_modes, target_transform
from reelframe.operators.lists import top_k_vocabulary
from reelframe.operators.profile import choose_transform, skew_profile
from reelframe.sources.films import (
    FEATURE_COLUMNS,
    SIDE_COLUMNS,
    distinct_films,
    film_extras,
    films,
)
from reelframe.session import new_work_path
from reelframe.sources.store import stored, write_features

PRESETS = ("log", "raw", "basic", "counts")
SPLITS = ("train", "test")
FLAGS = ["belongs_to_collection", "homepage", "imdb_id", "poster_path", "status"]
TEXTS = ["title", "tagline", "overview", "original_title"]
SIZES = {  # feature that holds each list's size
    "genres": "genres_num", "production_countries": "countries_num", "spoken_languages": "languages_num",
    "production_companies": "companies_num", "Keywords": "Keywords_num", "cast": "cast_num", "crew": "crew_num",
}
SIZE_LOGS = {  # transform of each list's size in the log presets
    "genres": "log1p", "production_countries": "ln", "spoken_languages": "ln",
    "production_companies": "ln", "Keywords": "log1p", "cast": "log1p", "crew": "log1p",
}
LOGGED = {  # amounts and lengths under log1p in each preset
    "log": ["budget", "popularity", "popularity2", "totalVotes", "len_title", "len_tagline",
            "words_tagline", "len_original_title", "words_title", "words_original_title"],
    "raw": ["popularity2", "budget", "popularity"],
}


@dataclass
class RecipeState:
    """Everything a recipe learns from the data; small and driver-side."""

    preset: str
    modes: dict = field(default_factory=dict)
    # Feature groups and their sorted values, each with whether it differs between films.
    vocab: dict[str, list[tuple]] = field(default_factory=dict)
    transforms: dict = field(default_factory=dict)  # counts preset: column -> transform
    means: dict = field(default_factory=dict)       # scalar -> mean before logs, which fills its nulls
    ranges: dict = field(default_factory=dict)      # scalar -> (lo, hi) after logs
    features: list = field(default_factory=list)
    scalars: list = field(default_factory=list)
    unparsed: dict = field(default_factory=dict)    # list column -> cells that are no valid list


def side_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One side row per imdb_id. Repeated keys are averaged column by column,
    since nothing says which fetch is right, so the join never multiplies a
    film into several feature rows."""
    side = film_extras(spark, data_dir)
    return side.groupBy("imdb_id").agg(*[F.avg(c).alias(c) for c in SIDE_COLUMNS])


def _uses_side(preset: str) -> bool:
    return preset in ("log", "raw")


def _lists_for(preset: str) -> dict[str, str]:
    if preset in ("basic", "counts"):
        return {c: LIST_FIELDS[c] for c in ("genres", "production_countries", "spoken_languages")}
    return dict(LIST_FIELDS)


def _full_vocab_lists(preset: str) -> list[str]:
    if preset in ("basic", "counts"):
        return ["genres", "production_countries", "spoken_languages"]
    return ["genres"]


def input_rows(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Film rows of the splits (copies kept)."""
    return films(spark, data_dir, FEATURE_COLUMNS + ["revenue"], splits, dedupe=False)


def film_modes(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS) -> dict:
    """The commonest date and genres cell, which fill missing ones."""
    rows = input_rows(spark, data_dir, splits).select("id", "release_date", "genres")
    return fit_modes(distinct_films(rows), ["release_date", "genres"])


def with_records(rows: DataFrame, modes: dict, lists: dict[str, str] = LIST_FIELDS) -> DataFrame:
    """``rows`` with missing cells filled and the text of each list column replaced by its
    records, ``rec_<column>``, and whether it is broken, ``bad_<column>``."""
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items() if v is not None})
    rows = rows.withColumns({f"rec_{c}": F.coalesce(plain_records(F.col(c), f), parse_records(F.col(c), [f])) for c, f in lists.items()})
    return rows.withColumns({f"bad_{c}": (F.col(c).isNotNull() & F.col(f"rec_{c}").isNull()).cast("int") for c in lists}).drop(*LIST_FIELDS)


def read_films(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame]:
    """The modes and the films with their lists parsed and stored, for jobs that fit several recipes."""
    modes = film_modes(spark, data_dir)
    return modes, stored(with_records(input_rows(spark, data_dir), modes), "parsed-films")


def _scalar_exprs(preset: str) -> dict[str, Column]:
    """Per-row numeric columns of a preset, before logs, filling and scaling.
    List sizes come from the parsed records in ``rec_<column>``."""
    out: dict[str, Column] = {}
    for c in FLAGS:
        out[c] = F.col(c).isNotNull().cast("double")
    for c in ["budget", "popularity", "runtime"] + (SIDE_COLUMNS if _uses_side(preset) else []):
        out[c] = F.col(c).cast("double")
    if preset != "basic":
        for c in LIST_FIELDS:
            out[SIZES[c]] = F.coalesce(F.size(f"rec_{c}"), F.lit(0)).cast("double")
        for k, v in date_parts(parse_short_date(F.col("release_date"))).items():
            out[f"release_date_{k}"] = v.cast("double")
        for c in TEXTS:
            out[f"len_{c}"] = text_length(F.col(c)).cast("double")
            out[f"words_{c}"] = word_count(F.col(c)).cast("double")
    return out


def prepare(spark: SparkSession, data_dir: str, preset: str, modes: dict,
            splits: tuple[str, ...] = SPLITS, parsed: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Parse every film once into a narrow row: scalars, token arrays per list
    column, the language and (basic) the release year and month. Copies of a
    film are removed on this narrow form, and the result is written to the
    shared folder so every fit pass and the final transform read it instead of
    re-parsing list text. ``parsed`` holds films whose lists are parsed already."""
    # Sizes, tokens and the count of broken cells all read one parse of each cell.
    rows = parsed
    if rows is None:
        rows = with_records(input_rows(spark, data_dir, splits), modes, _lists_for(preset) if preset == "basic" else LIST_FIELDS)
    if _uses_side(preset):
        rows = rows.join(side_ratings(spark, data_dir), on="imdb_id", how="left")
    scalars = _scalar_exprs(preset)
    tokens = {
        f"tok_{c}": F.coalesce(record_tokens(F.col(f"rec_{c}"), f), F.array().cast("array<string>"))
        for c, f in _lists_for(preset).items()
    }
    extra = {}
    if preset == "basic":
        d = parse_mixed_date(F.col("release_date"))
        extra = {"release_y": F.year(d), "release_m": F.month(d)}
    narrow = rows.select(
        "id", "split", target_transform(F.col("revenue")).alias("label"), "original_language",
        *[v.alias(k) for k, v in {**scalars, **tokens, **extra}.items()], *[f"bad_{c}" for c in _lists_for(preset)],
    )
    path = new_work_path(spark, f"prepared-{preset}")
    distinct_films(narrow).write.parquet(path)
    return spark.read.parquet(path), list(scalars)


def _logged(exprs: dict[str, Column], state: RecipeState) -> dict[str, Column]:
    """Apply the preset's logs to the named scalar features."""
    p = state.preset
    out = dict(exprs)
    for c in LOGGED.get(p, []):
        if c in out:
            out[c] = log1p_safe(out[c])
    if p in ("log", "raw"):
        for c, kind in SIZE_LOGS.items():
            key = SIZES[c]
            if key in out:
                out[key] = log1p_safe(out[key]) if kind == "log1p" else ln_positive(F.greatest(out[key], F.lit(1.0)))
    if p == "counts":
        for c, t in state.transforms.items():
            if c in out and t:
                out[c] = TRANSFORMS[t](out[c])
    return out


def _filled(state: RecipeState) -> dict[str, Column]:
    """Scalars with nulls replaced by the mean of both splits, then logged."""
    filled = {c: F.coalesce(F.col(c), F.lit(float(state.means[c] or 0.0))) for c in state.scalars}
    return _logged(filled, state)


def _values_of(group: str) -> Column:
    """The values of a film that a group of indicators looks for."""
    if group.startswith("year") or group.startswith("month"):
        return F.array(F.col("release_y" if group == "year" else "release_m").cast("string"))
    return F.array("original_language") if group == "original_language" else F.col(f"tok_{group}")


def _indicators(group: str, values: list[tuple]) -> Column:
    """0/1 per value. The values are one literal, so the plan stays small however many there are;
    a value that every film has is constant and scales to 0."""
    known = F.from_json(F.lit(json.dumps([{"t": str(t), "on": float(on)} for t, on in values])), "array<struct<t:string,on:double>>")
    held = _values_of(group)
    return F.transform(known, lambda v: F.when(F.array_contains(held, v["t"]), v["on"]).otherwise(F.lit(0.0)))


def fit_recipe(spark: SparkSession, data_dir: str, preset: str = "log",
               splits: tuple[str, ...] = SPLITS, read: tuple[dict, DataFrame] | None = None) -> tuple[RecipeState, DataFrame]:
    """Learn a recipe's state over the distinct films of the splits; returns
    the state and the prepared narrow table it was fitted on. ``read`` is the
    result of ``read_films``, for jobs that fit several recipes."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose one of {PRESETS}")
    state = RecipeState(preset)
    state.modes, parsed = read or (film_modes(spark, data_dir, splits), None)
    prepared, scalars = prepare(spark, data_dir, preset, state.modes, splits, parsed)

    lists = _lists_for(preset)
    long = prepared.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"tok_{c}").alias("toks")) for c in lists
    ])).alias("l")).select("l.column_name", F.explode("l.toks").alias("token"))
    counts = long.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    full = [c for c in _full_vocab_lists(preset) if c in lists]
    capped = {c: TOP_K[c] for c in lists if c not in full}
    kept_df = counts.where(F.col("column_name").isin(full)).select("column_name", "token", F.col("occurrences").alias("n"))
    if capped:
        kept_df = kept_df.unionByName(top_k_vocabulary(counts, capped).select("column_name", "token", "n"))
    films_seen = prepared.count()
    kept = [(r["column_name"], r["token"], r["n"]) for r in kept_df.collect()]
    # A value held by all films occurs at least as often as there are films; only those are counted again.
    frequent = [(c, t) for c, t, n in kept if n >= films_seen]
    held = prepared.agg(F.lit(1), *[F.sum(F.array_contains(f"tok_{c}", t).cast("int")) for c, t in frequent]).first()[1:]
    constant = {k for k, n in zip(frequent, held) if n == films_seen}
    for c in lists:
        state.vocab[c] = sorted((t, (c, t) not in constant) for col, t, _ in kept if col == c)
    groups = {"original_language": "original_language"}
    if preset == "basic":
        groups |= {"year": "release_y", "month": "release_m"}
    for group, column in groups.items():
        levels = {r[0]: r["count"] for r in prepared.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
        if group == "month":
            levels = {m: levels.get(m, 0) for m in range(1, 13)}
        state.vocab[group] = sorted((str(v), n < films_seen) for v, n in levels.items())
    if preset == "counts":
        skew_cols = ["budget", "popularity", "runtime"] + list(SIZES.values()) + \
            [f"{k}_{c}" for c in TEXTS for k in ("len", "words")]
        vals = prepared.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in skew_cols
        ])).alias("v")).select("v.*")
        order = ["none", "log1p", "ln", "log2", "log10"]
        chosen = choose_transform(skew_profile(vals, order), order).collect()
        state.transforms = {r["column_name"]: (None if r["transform"] in (None, "none") else r["transform"])
                            for r in chosen}

    state.scalars = scalars
    row = prepared.agg(*[F.avg(c).alias(c) for c in scalars], *[F.sum(f"bad_{c}").alias(f"bad_{c}") for c in lists]).first()
    state.means = {c: row[c] for c in scalars}
    state.unparsed = {c: row[f"bad_{c}"] or 0 for c in lists}
    logged = _filled(state)
    row = prepared.agg(*[f(x).alias(f"{k}_{c}") for c, x in logged.items() for k, f in (("lo", F.min), ("hi", F.max))]).first()
    state.ranges = {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in logged}
    state.features = [name for part in _layout(state) for name in (
        part if isinstance(part, list) else [f"{part}={t}" for t, _ in state.vocab[part]])]
    return state, prepared


def _layout(state: RecipeState) -> list[list[str] | str]:
    """Runs of scalars and groups of indicators, so that all feature names stand in code-point order."""
    parts: list[list[str] | str] = []
    for name in sorted([*state.scalars, *(f"{g}=" for g, values in state.vocab.items() if values)]):
        if name.endswith("="):
            parts.append(name[:-1])
        elif parts and isinstance(parts[-1], list):
            parts[-1].append(name)
        else:
            parts.append([name])
    return parts


def save_recipe(spark: SparkSession, state: RecipeState, path: str) -> None:
    """Store a fitted recipe as JSON text; refuses an occupied path."""
    spark.createDataFrame([(json.dumps(asdict(state)),)], "value string").coalesce(1).write.text(path)


def load_recipe(spark: SparkSession, path: str) -> RecipeState:
    return RecipeState(**json.loads(spark.read.text(path).first().value))


def recipe_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and name of every element of the default recipe's feature array."""
    state, _ = fit_recipe(spark, data_dir, "log")
    return spark.createDataFrame(list(enumerate(state.features)), "position int, name string")


def apply_recipe(state: RecipeState, prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table: id, split, label (ln(1 + revenue), null for test
    films), the prepared columns to ``keep`` and ``x``, every feature filled with its mean, logged and scaled to
    [0, 1] by the fitted range (0 for a constant feature)."""
    scaled = {}
    for c, x in _filled(state).items():
        lo, hi = state.ranges[c]
        varies = lo is not None and hi > lo
        scaled[c] = F.coalesce((x - F.lit(float(lo))) / F.lit(float(hi) - float(lo)), F.lit(0.0)) if varies else F.lit(0.0)
    parts = [F.array(*(scaled[c] for c in part)) if isinstance(part, list) else _indicators(part, state.vocab[part])
             for part in _layout(state)]
    return prepared.select("id", "split", "label", *keep, F.concat(*parts).alias("x"))


def film_feature_table(spark: SparkSession, data_dir: str, preset: str = "log",
                       read: tuple[dict, DataFrame] | None = None) -> tuple[DataFrame, RecipeState]:
    state, prepared = fit_recipe(spark, data_dir, preset, read=read)
    return apply_recipe(state, prepared), state


def _write_and_reload(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    table, _ = film_feature_table(spark, data_dir, preset)
    return write_features(spark, table, f"features-{preset}")


def film_features_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default recipe, written partitioned by split and read back."""
    return _write_and_reload(spark, data_dir, "log")


def film_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default recipe with only popularity2, budget and popularity logged."""
    return _write_and_reload(spark, data_dir, "raw")


def film_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic recipe: flags, full multi-hots, year and month indicators."""
    return _write_and_reload(spark, data_dir, "basic")


def film_features_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts recipe: multi-hots, all list sizes, date parts, text lengths,
    skew-driven logs."""
    return _write_and_reload(spark, data_dir, "counts")
