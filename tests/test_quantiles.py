"""Tests that exact quantiles match a reference computed from sorted lists."""

from random import Random

import pytest

from eventmart.operators.quantiles import exact_quantiles
from tests.builders import make_df, collect_tuples

PERCENTILES = {"p1": 1, "median": 50, "p90": 90, "greatest": 100}


@pytest.mark.parametrize("band_bits", [0, 3, 16])
def test_exact_quantiles_match_nearest_rank_reference(spark, band_bits):
    rng = Random(3)
    groups = {
        None: [4, 1, 3, 2],
        "": [7, None],
        "ten": list(range(10)),
        "tied": [0] * 50 + [1] * 50,
        "wide": [
            -(2**63),
            2**63 - 1,
            2**63 - 1,
            *(rng.randint(-99, 99) for _ in range(200)),
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, "name string, value bigint", *rows, ("only null", None))

    expected = []
    for name, values in groups.items():
        ordered = sorted(value for value in values if value is not None)
        ranks = (-(-len(ordered) * percent // 100) for percent in PERCENTILES.values())
        expected.append(
            (name, len(ordered), sum(ordered), *(ordered[rank - 1] for rank in ranks))
        )
    assert (
        collect_tuples(exact_quantiles(df, ["name"], "value", PERCENTILES, band_bits))
        == expected
    )
