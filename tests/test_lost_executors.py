"""Jobs that assign row numbers or keep state must be deterministic under stage retries."""

import pytest

from orderlake import plans
from tests.comparing import assert_matches_sql


@pytest.mark.usefixtures("scattered", "losing_shuffles")
@pytest.mark.parametrize(
    "query",
    [
        plans.bus_to_star_schema,
        plans.assign_surrogate_keys,
        plans.stream_status_transitions,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dirs, query):
    assert_matches_sql(query(spark, data_dirs["odd"]), query, data_dirs["odd"])
