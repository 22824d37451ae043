"""Typing of collector text against plain Python on generated strings."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from waitlens.functions import flag_from_text, int_from_text, null_marker

NUMBERISH = st.text(alphabet="0123456789.-e", min_size=0, max_size=8)
WORDS = st.sampled_from(["True", "False", "true", "N/A", "", "1", "is_open", None])


def python_int(text):
    if text is None or text == "N/A":
        return 0
    try:
        value = float(text)
    except ValueError:
        return 0
    if not math.isfinite(value) or abs(value) >= 2**63:
        return 0
    return int(value)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(NUMBERISH, st.none()), min_size=1, max_size=60))
def test_numbers_truncate_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_from_text(null_marker("v"))).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=20))
def test_flag_is_false_only_for_false(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(flag_from_text(null_marker("v"))).collect()]
    assert got == [v != "False" for v in values]
