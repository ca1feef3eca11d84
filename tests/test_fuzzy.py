"""The name scorer against an independent dynamic-programming reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tarifa.functions.fuzzy import lcs_length, weighted_ratio


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@given(st.text(alphabet="abcñ _", max_size=12), st.text(alphabet="abcñ _", max_size=12))
@settings(max_examples=300, deadline=None)
def test_lcs_matches_dp(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)


def ratio_dp(a, b):
    return 0.0 if not a or not b else 200.0 * lcs_dp(a, b) / (len(a) + len(b))


def test_weighted_ratio_cases():
    assert weighted_ratio("precio", "precio") == 100.0
    assert weighted_ratio("", "precio") == 0.0
    # A name containing a synonym scores 90 through the partial rule (length ratio >= 1.5).
    assert weighted_ratio("precio_con_iva", "precio") == 90.0
    # Similar lengths: plain ratio.
    assert abs(weighted_ratio("preico", "precio") - ratio_dp("preico", "precio")) < 1e-9
    # Token order does not matter for similar lengths.
    assert weighted_ratio("lista precio", "precio lista") == 95.0
