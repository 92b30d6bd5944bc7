"""Laws of the repaired asset history."""

import pytest

from marketlake.operators import history
from marketlake.sources.tables import read_table

from .conftest import scale_dir, spark_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repaired_history_is_sound_and_stays_as_it_is(spark, scale):
    repaired = history.asset_history_repair(read_table(spark, scale_dir(scale), "asset_versions")).cache()
    assert repaired.count() > 0
    assert history.asset_history_check(repaired).count() == 0
    assert spark_rows(history.asset_history_repair(repaired)) == spark_rows(repaired)
