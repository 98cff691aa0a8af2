"""School separation, pupil projection, figure history and spending effect against direct calculations."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
import numpy as np
import pytest

from statpanel import jobs
from statpanel.operators.fixed_effects import two_way_effects
from statpanel.plans import municipality_analyses as MA
from statpanel.plans.figure_history import published_figure_history
from statpanel.plans.lineage_sql import SCHOOL_TRACK_SEPARATION_SQL
from statpanel.plans.name_suggestions import name_suggestions
from tests.lines import report_lines, spending_file
from tests.rows import TABLES
from tests.test_datasets import CODES, PRIMARY


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_separation_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = {r[:5]: r[5] for r in con.execute(SCHOOL_TRACK_SEPARATION_SQL).fetchall()}
    rows = jobs.school_track_separation(spark, folder).collect()
    found = {tuple(r)[:5]: r.separation for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, value in found.items():
        assert value == (None if expected[key] is None else pytest.approx(expected[key], abs=1e-9))


def projected(counts, years, ages, last):
    """One municipality's projection from its (year, age) counts."""
    result, before = {}, {a: counts[last, a] for a in ages}
    for k in range(1, 6):
        now = {}
        for a in ages:
            pairs = [y for y in years if y - 1 in years]
            divisor = sum(counts[y - 1, a - 1] for y in pairs)
            now[a] = before[a - 1] * sum(counts[y, a] for y in pairs) / divisor if divisor else counts[last, a]
            result[last + k, a] = now[a]
        before = now
    return result


def test_projection_moves_groups_up_an_age(spark):
    rng = random.Random(8)
    codes = spark.createDataFrame([(c, n, y, "P", "P", None, None) for c, n, y in [(1, "Aa", 2010), (2, "Aa", 2020), (3, "Bb", 2020), (4, "Cc", 2020)]], CODES)
    current = {1: 2, 2: 2, 3: 3}
    rows, counts = [], defaultdict(lambda: defaultdict(int))
    for code in (1, 2, 3, 99, None):
        for year in (2015, 2016, 2018, 2019, 2020):  # 2017 is missing from the table
            for age in (4, 5, 6, 8):  # so is the age of 7
                if rng.random() < 0.8:
                    pupils = rng.choice([-1, 0, 5, 20, 31])
                    rows += [(year, "01AA", str(len(rows)), "S", code, "X", "Bo", age, pupils)] * rng.choice([1, 2])
                    if code in current:
                        counts[current[code]][year, age] += max(pupils, 0)
    found = {tuple(r)[:4]: r.pupils for r in MA.primary_pupil_projection(spark.createDataFrame(rows, PRIMARY), codes).collect()}
    names = {2: "Aa", 3: "Bb"}
    expected = {
        (code, names[code], *key): value
        for code in names
        for key, value in projected(counts[code], {2015, 2016, 2018, 2019, 2020}, (4, 5, 6, 8), 2020).items()
    }
    assert found == pytest.approx(expected)
    assert MA.primary_pupil_projection(spark.createDataFrame([], PRIMARY), codes).count() == 0


def test_history_starts_a_row_where_a_figure_changes(spark):
    def body(value):
        return [["Delft", "Begroting", "4.1", value]]

    spending = {"Gemeenten_2020_a.csv": body("5"), "Gemeenten_2020_b.csv": body("5"), "Gemeenten_2020_c.csv": body("7"),
                "Gemeenten_2020_d.csv": [["Ede", None, "4.1", "9"]], "Gemeenten_2020_e.csv": body("5"), "Gemeenten_2020_f.csv": body("6")}
    days = {path: datetime(2021, 1, min(k, 5), tzinfo=timezone.utc) for k, path in enumerate(spending, start=1)}
    lines = report_lines(spark, {p: spending_file("t", ["Lonen"], rows) for p, rows in spending.items()}, days)
    name = "Laag_en_langdurig_laag_inkomen_{}.csv"
    rates = {name.format(1): [["2020*", "Delft", "laag", "1,5", None]], name.format(2): [["2020*", "Delft", "laag", "1,5", None]],
             name.format(3): [["2020", "Delft", "laag", "1,5", "6,5"], [None, "Delft", "laag", "1,5", "6,5"]]}
    when = {path: datetime(2022, 1, k, tzinfo=timezone.utc) for k, path in enumerate(rates, start=1)}
    releases = report_lines(spark, {p: spending_file("t", ["k", "r"], rows) for p, rows in rates.items()}, when)
    history = published_figure_history(lines, releases).collect()
    found = {(r.dataset, r.report_type, r.item, r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history}
    # The files e and f are of one time, so f counts.
    assert found == {
        ("spending", "Begroting", "4.1", 5.0, 1, 3), ("spending", "Begroting", "4.1", 7.0, 3, 5), ("spending", "Begroting", "4.1", 6.0, 5, None),
        ("poverty", None, "laag", None, 1, 3), ("poverty", None, "laag", 6.5, 3, None),
    }
    assert len(history) == 5


def test_latest_history_equals_current_spending(spark, sf_small):
    history = jobs.published_figure_history(spark, sf_small).where("dataset = 'spending' and valid_to is null")
    current = jobs.spending_revision_upsert(spark, sf_small)
    key = ("year", "municipality", "report_type")
    latest = {(*[r[k] for k in key], r["item"]): r["value"] for r in history.collect()}
    assert latest == {(*[r[k] for k in key], r["task"]): float(r["total"]) for r in current.collect()}


def test_effects_within_municipalities_equal_a_fit_with_all_intercepts(spark):
    rng = np.random.default_rng(2)
    rows = [(m, y, *(float(x) for x in rng.normal(m, 1, 3))) for m in range(12) for y in range(2015, 2021) if rng.random() < 0.7]
    rows.append((99, 2017, 5.0, 1.0, 100.0))  # a municipality with one year

    def fit(rows):
        found = two_way_effects(spark.createDataFrame(rows, "m int, year int, y double, a double, b double"), "y", ("a", "b"), "m", "year")
        return [found["a"], found["b"]]

    table = np.array(rows)
    dummies = [table[:, k : k + 1] == np.unique(table[:, k])[None, :] for k in (0, 1)]
    x = np.concatenate([table[:, 3:], *dummies], axis=1)
    inverse = np.linalg.pinv(x.T @ x)
    coefficients = inverse @ x.T @ table[:, 2]
    rest = table[:, 2] - x @ coefficients
    scores = np.array([x[table[:, 0] == m].T @ rest[table[:, 0] == m] for m in np.unique(table[:, 0])])
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    expected = np.array([coefficients[:2], errors[:2]]).T
    assert np.allclose(fit(rows), expected)
    assert np.allclose(fit([(m, y, o, a, b + 7 * (m == 3) + 2 * (y == 2016)) for m, y, o, a, b in rows]), expected)
    assert fit([(m, y, o, a, 3 * a + m) for m, y, o, a, _ in rows]) == [(None, None)] * 2
    assert fit([(m, y, o, a, m + y / 10) for m, y, o, a, _ in rows]) == [(None, None)] * 2
    assert fit([]) == [(None, None)] * 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row, old = [i], row
        for j, y in enumerate(b, start=1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    rng = random.Random(1)
    known = ["Súdwest-Fryslân", "'s-Gravenhage", "Ee", "Ede", "Epe", "A", "Bergen (L.)", "Bergen (NH.)", "ede", "--"]
    known += ["".join(rng.choice("abcé ") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    asked = ["SUDWEST FRYSLAN", "s gravenhaag", "BERGEN", "", "?!", "E", "Ede", "Edde", "Súdwest-Fryslân", "far from all of them"]
    asked += ["".join(rng.choice("abcdE-") for _ in range(rng.randint(1, 10))) for _ in range(150)]
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name).lower() if c.isalnum())
    expected = {}
    for name in set(asked) - set(known):
        near = sorted((edits(plain(name), plain(k)), k.encode(), k) for k in set(known)) if plain(name) else [(9,)]
        first = near[0]
        found = (first[2], first[0], sum(n[0] == first[0] for n in near)) if first[0] <= 2 else (None, None, 0)
        expected["x", name] = (asked.count(name), *found)
    codes = spark.createDataFrame([(k, n, 2020, "P", "P", None, None) for k, n in enumerate(known * 2)], CODES)
    names = spark.createDataFrame([("x", n) for n in [*asked, None]], "source string, name string")
    rows = name_suggestions(names, codes).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)
