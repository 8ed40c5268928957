"""Property tests: formulas and text parsing against plain Python on generated rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mandiflow.functions import features as fx
from mandiflow.functions.text import parse_number_text

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


def maybe(s):
    return st.one_of(st.none(), s)


ROW = st.tuples(
    maybe(finite), maybe(finite), maybe(finite), maybe(finite),
    maybe(st.integers(0, 10_000)), maybe(st.integers(0, 10_000)), maybe(st.integers(0, 10_000)),
    maybe(finite), maybe(st.integers(0, 100_000)), maybe(st.integers(-10, 100_000)),
)
SCHEMA = (
    "t double, h double, rain double, ph double, n long, p long, k long, "
    "yld double, modal long, cost long"
)


def _py(t, h, rain, ph, n, p, k, yld, modal, cost):
    npk = None if None in (n, p, k) else n / (p + k + 0.01)
    thi = None if None in (t, h) else (1.8 * t + 32) - (0.55 - 0.0055 * h) * (1.8 * t - 26)
    rph = None if None in (rain, ph) else rain * ph
    rev = None if None in (yld, modal) else yld * 10 * modal
    ratio = (None if rev is None else rev / cost) if (cost is not None and cost > 0) else 0.0
    return npk, thi, rph, rev, ratio


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_formulas_match_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = df.select(
        fx.npk_ratio("n", "p", "k"),
        fx.temp_humidity_index("t", "h"),
        fx.rainfall_ph_interaction("rain", "ph"),
        fx.revenue_per_ha("yld", "modal"),
        fx.price_to_cost_ratio(fx.revenue_per_ha("yld", "modal"), F.col("cost")),
    ).collect()
    assert [tuple(r) for r in out] == [_py(*r) for r in rows]


def _py_number(s):
    if s is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", s).replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(s)


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" ,.0123456789-+NRa\t", max_size=12),
    st.from_regex(r"\A ?[0-9]{1,3}(,[0-9]{2,3}){0,3}(\.[0-9]{1,2})? ?\Z"),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=40))
def test_number_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number_text("s")).collect()]
    assert got == [_py_number(t) for t in texts]
