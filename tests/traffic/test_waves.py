"""Test that replaying snapshots does not reshuffle all response bodies for each micro-batch."""

import pytest

from tests.building import create_dataframe, response, values
from tests.traffic.measuring import noise, traffic
from touchline.schemas import SNAPSHOT_RESPONSES
from touchline.streaming.replay import with_pull_arrival_time, replay


@pytest.mark.parametrize(("pulls", "most_bytes"), [(10, 100_000), (60, 1_500_000)])
def test_bodies_are_shuffled_at_most_once(
    spark, tmp_path, large_batches, pulls, most_bytes
):
    recorded = [response(noise(n, 10_000), n, pull_id=n % pulls) for n in range(100)]
    batches = []

    def start_stream(runner):
        stream = runner.read(SNAPSHOT_RESPONSES)
        return runner.start(
            stream, lambda batch, _: batches.append(values(batch, "pull_id body"))
        )

    with traffic(spark) as metrics:
        incoming_df = with_pull_arrival_time(
            create_dataframe(spark, SNAPSHOT_RESPONSES, recorded)
        )
        replay(incoming_df, SNAPSHOT_RESPONSES, start_stream, str(tmp_path))
    assert sorted(sum(batches, [])) == sorted(
        (row["pull_id"], row["body"]) for row in recorded
    )
    assert len(batches) == 3 and sum(len(dict(batch)) for batch in batches) == pulls
    assert metrics.shuffled_bytes < most_bytes
