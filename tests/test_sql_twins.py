"""Each job's Spark result equals its DuckDB SQL twin, on clean and on odd tables."""

import pytest

from staykit.plans import runs
from tests.conftest import duck, rows_of_spark, rows_of_sql

TWINS = runs.sql_twins()
WRITERS = {"build_daily_property_performance", "insert_ignore_bookings", "apply_booking_changes",
           "apply_updates", "booking_status_history_from_changes", "booking_status_history_stream"}


@pytest.mark.parametrize("name", sorted(TWINS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(runs, name)(spark, folder)
    expected = rows_of_sql(duck(folder), TWINS[name], df.columns)
    assert rows_of_spark(df) == expected
