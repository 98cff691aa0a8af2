"""Properties that hold for any input: conservation, split invariance, subtotals, partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statpanel.plans import enrollment as E
from statpanel.plans import spending as S
from tests.lines import report_lines, spending_file
from tests.test_datasets import secondary_rows

LABELS = [
    "Praktijkonderwijs alle vj",
    "Brugjaar 1-2",
    "HAVO/VWO lj 3",
    "VMBO BL lj 3-4",
    "VMBO KL lj 3-4",
    "VMBO GL lj 3-4",
    "VMBO TL lj 3-4",
    "VMBO lj 1",
    "VMBO ab lj 1",
    "HAVO lj 4-5",
    "VWO lj 4-6",
    "vwo lj 4",
    "VAVO lj 1",
    "VO lj 1",
    None,
]
PLACES = ["UTRECHT", "DEN HELDER", "ÉÉNDORP", None]

secondary_row = st.tuples(
    st.sampled_from([2020, 2021]),
    st.sampled_from(PLACES),
    st.sampled_from(LABELS),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 500)),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(secondary_row, min_size=1, max_size=30))
def test_pivot_conserves_classified_pupils_and_split_keeps_totals(spark, rows):
    df = secondary_rows(spark, [(i, y, p, lab, g, n) for i, (y, p, lab, g, n) in enumerate(rows)])
    classified = E.secondary_classified(df)
    expected = sum(r.pupils for r in classified.collect())
    wide = E.enrollment_secondary(df).collect()
    got = sum(r.praktijk + r.havo_vwo + r.vmbo + r.havo + r.vwo + r.other_tracks for r in wide)
    assert got == expected
    split = {(r.year, r.municipality): r for r in E.enrollment_secondary_split(df).collect()}
    for r in wide:
        s = split[(r.year, r.municipality)]
        assert s.vmbo_all + s.praktijk + s.havo_vwo + s.havo + s.vwo + s.other_tracks == (
            r.vmbo + r.praktijk + r.havo_vwo + r.havo + r.vwo + r.other_tracks
        )
    single = E.enrollment_secondary(df.repartition(1)).collect()
    many = E.enrollment_secondary(df.repartition(7)).collect()
    assert sorted(map(tuple, single)) == sorted(map(tuple, many)) == sorted(map(tuple, wide))


amount = st.one_of(st.just("."), st.just(""), st.integers(-50, 500).map(str))
spending_row = st.tuples(
    st.sampled_from(["Aa", "Bb", None]),
    st.sampled_from(["Begroting", "Jaarrekening"]),
    st.sampled_from(["4.1 x", "4.2 y", None]),
    amount,
    amount,
)


@SETTINGS
@given(st.lists(spending_row, min_size=1, max_size=15))
def test_subtotals_equal_their_details(spark, rows):
    body = [[m, t, task, a, b] for m, t, task, a, b in rows]
    lines = report_lines(spark, {"iv3/2021/Gemeenten_2021_a.csv": spending_file("t", ["1.1 W", "3.8 G"], body)})
    detail = S.expenses_detail(lines).collect()
    sums: dict = {}
    for r in detail:
        if r.task != S.SUBTOTAL_TASK and r.municipality is not None and r.report_type is not None:
            key = (r.year, r.municipality, r.report_type)
            sums[key] = sums.get(key, Decimal(0)) + r.total
    subtotals = {(r.year, r.municipality, r.report_type): r.total for r in detail if r.task == S.SUBTOTAL_TASK}
    assert subtotals == sums
