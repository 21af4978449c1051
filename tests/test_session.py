"""Test how the library configures an externally created SparkSession."""

import pytest

from seatsweep.sources.tables import FrameTables

SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


@pytest.mark.parametrize(("is_set", "expected"), [(False, "true"), (True, "false")])
def test_skew_join_optimization_is_forced_unless_already_set(
    spark, configure, is_set, expected
):
    configure(SKEW_JOIN_SETTING, "false")
    if not is_set:
        spark.conf.unset(SKEW_JOIN_SETTING)
    FrameTables(spark, {})
    assert spark.conf.get(SKEW_JOIN_SETTING) == expected
