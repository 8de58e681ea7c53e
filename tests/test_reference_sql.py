import math

import pytest

from reelframe.plans import cleaning, encoding, profiling, tables

from reference_tables import duck

CASES = [
    (cleaning.film_means_filled, cleaning.FILM_MEANS_FILLED_SQL, ["id"]),
    (cleaning.film_presence_flags, cleaning.FILM_PRESENCE_FLAGS_SQL, ["id"]),
    (cleaning.film_label_transform, cleaning.FILM_LABEL_TRANSFORM_SQL, ["id"]),
    (cleaning.film_text_lengths, cleaning.FILM_TEXT_LENGTHS_SQL, ["id"]),
    (tables.films_with_extras, tables.FILMS_WITH_EXTRAS_SQL, None),
    (tables.side_join_report, tables.SIDE_JOIN_REPORT_SQL, ["split"]),
    (tables.film_null_profile, tables.FILM_NULL_PROFILE_SQL, ["column_name"]),
    (tables.patched_films, tables.PATCHED_FILMS_SQL, ["id"]),
    (profiling.revenue_by_language, profiling.REVENUE_BY_LANGUAGE_SQL, ["original_language"]),
    (encoding.scaled_amounts, encoding.SCALED_AMOUNTS_SQL, ["id"]),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6 - int(math.floor(math.log10(abs(v)))) if v else 6)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, job, sql, key, data):
    data_dir = request.getfixturevalue(data)
    got = job(spark, data_dir)
    cols = got.columns
    expected = duck(data_dir, sql)
    assert list(expected.columns) == cols
    exp_rows = [{c: (None if (isinstance(v, float) and math.isnan(v)) else v) for c, v in zip(cols, row)}
                for row in expected.itertuples(index=False)]
    got_rows = [r.asDict() for r in got.collect()]
    if key:
        assert len({tuple(r[k] for k in key) for r in got_rows}) == len(got_rows)
    assert _rows(got_rows, cols) == _rows(exp_rows, cols)
