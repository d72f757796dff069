"""Test fuzzy matching of mistyped serial numbers against the inventory."""

from bitacora.jobs.quality import serial_suggestions
from tests.support.frames import assert_rows
from tests.support.landed import land
from tests.support.plans import broadcast_keys, physical_plan


def test_small_input_files_do_not_trigger_broadcast_join(spark, data_dir):
    inventory = [{"serie": serial} for serial in ("a100", "c100", "z999")]
    land(
        data_dir,
        catastro_raw=inventory,
        ae_raw=[{"serie": "b100 b100 a100", "fecha": "5/3/2024"}],
    )
    suggestions_df = serial_suggestions(spark, data_dir)
    assert broadcast_keys(physical_plan(suggestions_df)) == set()
    assert_rows(
        suggestions_df, [("h1", "B100", "A100", 2, 2), ("h1", "B100", "C100", 2, 2)]
    )
    # Check again now that AQE has re-optimized the plan using runtime shuffle sizes.
    assert broadcast_keys(physical_plan(suggestions_df)) == set()
