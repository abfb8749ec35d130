"""Test that landing responses for the archive shuffles few bodies and writes compressed files."""

import pyarrow.parquet as pq

from tests.building import build_arrow_table, build_response, values
from tests.traffic.measuring import noise, traffic
from touchline.feeds import queries
from touchline.feeds.payloads import HISTORY_FEED
from touchline.schemas import HISTORY_RESPONSES
from touchline.sources.json_files import read_json_responses


def test_archive_shuffles_only_duplicates_and_compresses_files(
    spark, tmp_path, monkeypatch
):
    rows = [
        build_response(HISTORY_FEED, 1, {"minutes": n, "note": noise(n, 10_000)})
        for n in range(100)
    ]
    responses = build_arrow_table(HISTORY_RESPONSES, rows + rows[:3])
    pq.write_table(responses, tmp_path / "history_responses.parquet")
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    with traffic(spark) as metrics:
        records = queries.archive_history_records(spark, str(tmp_path))
    assert values(records, "minutes") == [(n,) for n in range(100)]
    assert (
        read_json_responses(spark, f"{tmp_path}/landed", HISTORY_RESPONSES).count()
        == 100
    )
    assert metrics.shuffled_bytes < 200_000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "landed").iterdir()) < 700_000
    )
