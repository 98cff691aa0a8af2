"""Approximate and statistical jobs checked against exact brute-force results."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from statpanel import jobs
from statpanel.plans import enrollment as E


def test_approx_distinct_locations_within_five_percent(spark, sf_small):
    got = {(r.year, r.province): (r.locations, r.boards) for r in jobs.approx_distinct_locations(spark, sf_small).collect()}
    sec = spark.read.parquet(os.path.join(sf_small, "secondary_enrollment.parquet")).collect()
    locations, boards = defaultdict(set), defaultdict(set)
    for r in sec:
        key = (r.schooljaar, r.provincie_vestiging)
        if r.brinvestigingsnummer is not None:
            locations[key].add(r.brinvestigingsnummer)
        if r.bevoegd_gezag is not None:
            boards[key].add(r.bevoegd_gezag)
    assert set(got) == set(locations)
    for key, (loc, brd) in got.items():
        assert abs(loc - len(locations[key])) <= 0.05 * len(locations[key])
        assert abs(brd - len(boards[key])) <= 0.05 * len(boards[key])


def test_approx_deciles_within_rank_tolerance(spark, sf_small):
    sizes = defaultdict(list)
    for r in E.location_sizes(spark.read.parquet(os.path.join(sf_small, "secondary_enrollment.parquet"))).collect():
        sizes[r.year].append(r.size)
    rows = jobs.approx_school_size_quantiles(spark, sf_small).collect()
    assert len(rows) == 9 * len(sizes)
    for r in rows:
        ordered = sorted(sizes[r.year])
        n = len(ordered)
        assert r.locations == n
        ranks = [i + 1 for i, s in enumerate(ordered) if s == r.size]
        assert ranks and min(abs(k - r.level * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_places_bounds(spark, sf_small):
    sec = spark.read.parquet(os.path.join(sf_small, "secondary_enrollment.parquet")).collect()
    per_year, per_place = defaultdict(int), defaultdict(int)
    for r in sec:
        per_year[r.schooljaar] += 1
        if r.plaatsnaam_vestiging is not None:
            per_place[(r.schooljaar, r.plaatsnaam_vestiging)] += 1
    got = {(r.year, r.place): (r.rows, r.year_rows) for r in jobs.approx_top_places(spark, sf_small).collect()}
    for (year, place), count in per_place.items():
        n = per_year[year]
        if count >= 0.01 * n:
            assert (year, place) in got
        if count < 0.009 * n:
            assert (year, place) not in got
    for (year, place), (rows, year_rows) in got.items():
        assert year_rows == per_year[year]
        assert abs(rows - per_place[(year, place)]) <= 0.001 * per_year[year]


def test_regression_matches_least_squares(spark, sf_small):
    from statpanel.jobs import REGRESSION_FEATURES, _regression_rows

    data = [
        r
        for r in _regression_rows(spark, sf_small).collect()
        if r.child_poverty_rate is not None and all(getattr(r, f) is not None for f in REGRESSION_FEATURES)
    ]
    x = np.array([[1.0] + [float(getattr(r, f)) for f in REGRESSION_FEATURES] for r in data])
    y = np.array([float(r.child_poverty_rate) for r in data])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    fitted = x @ beta
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r for r in jobs.poverty_rate_regression(spark, sf_small).collect()}
    assert set(got) == {"intercept", *REGRESSION_FEATURES}
    for term, expected in zip(["intercept", *REGRESSION_FEATURES], beta):
        assert abs(got[term].coefficient - expected) <= 1e-6 * max(1.0, abs(expected))
        assert got[term].rows == len(data)
        assert abs(got[term].r2 - r2) <= 1e-9


def test_clusters_cover_every_complete_municipality_once(spark, sf_small):
    rows = jobs.municipality_profile_clusters(spark, sf_small).collect()
    names = [r.municipality for r in rows]
    assert len(names) == len(set(names)) and names
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.years >= 1 for r in rows)
