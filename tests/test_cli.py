"""End-to-end tests that invoke the jobs through the CLI, as a scheduler would."""

import json

import pytest

from tests.building import values
from touchline.cli import main
from touchline.plans.publish import read_report


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(*args):
        output_path = str(tmp_path_factory.mktemp("job") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_job


def test_refresh_publish_and_query(spark, run, small, tmp_path):
    store_args = ("--store", tmp_path / "store")
    run("create-tables", *store_args, "--copy-from", small.folder)
    summary_df = run(
        "refresh", *store_args, "--landing", small.folder, "--tables", "teams"
    )
    assert values(summary_df, "table_name rows_before") == [
        ("teams", small.teams.count())
    ]

    watchlist = {"club": "VYR", "surnames": ["Brundavik"], "min_points": 0}
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"week": 33, "watchlists": [watchlist]}))
    reports_dir = str(tmp_path / "reports")
    assert (
        run(
            "publish",
            *store_args,
            "--reports",
            reports_dir,
            "--settings",
            settings_path,
        ).count()
        == 6
    )
    assert set(values(read_report(spark, reports_dir, "fixture_outlook"), "week")) == {
        (33,)
    }

    sql = "SELECT short_name FROM teams WHERE id = :id"
    assert values(run("sql", *store_args, sql, "--parameters", '{"id": 1}')) == [
        ("VYR",)
    ]
    assert (1, "VYR") in values(
        run("query", "club_names", "--data", tmp_path / "store")
    )
    superseded_df = run("superseded", *store_args, "--keep", 1)
    assert values(superseded_df) == [(f"{tmp_path}/store/teams/000001-full",)]


def test_fetch_and_stream(run, tmp_path):
    (tmp_path / "4-clubs").write_text('{"teams": []}')
    (tmp_path / "5-clubs").write_text("{}")
    path_args = ("--landing", tmp_path / "landing", "--store", tmp_path / "store")
    feed_args = (
        "--url-template",
        tmp_path.as_uri() + "/{league_id}-{endpoint}",
        "--endpoint",
        "clubs",
    )
    summary_df = run(
        "fetch", "snapshots", *path_args, *feed_args, "--run-id", "a", "--leagues", 4, 5
    )
    assert values(summary_df) == [(200, True, 2)]

    rejected_df = run(
        "stream", "teams", *path_args, "--checkpoint", tmp_path / "checkpoint"
    )
    assert values(rejected_df, "reason") == [("missing_array",)]


def test_named_query_prints_to_stdout(spark, small, capsys):
    main(["query", "club_names", "--data", small.folder])
    assert "VYR" in capsys.readouterr().out


def test_query_accepts_report_settings(run, small, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"week": 33, "clubs": ["QEL"]}))
    args = ("--data", small.folder, "--settings", settings_path)
    assert set(values(run("query", "fixture_outlook", *args), "week")) == {(33,)}
    assert set(values(run("query", "form_vs_season", *args), "team_short_name")) == {
        ("QEL",)
    }
    with pytest.raises(SystemExit, match="takes no settings"):
        run("query", "club_names", *args)


def test_backfills_single_table(run, small, tmp_path):
    path_args = ("--landing", small.folder, "--store", tmp_path / "store")
    summary_df = run(
        "backfill", "2022-03-14", "2022-03-18", *path_args, "--tables", "fixtures"
    )
    assert values(summary_df.where("inserted > 0"), "table_name") == [("fixtures",)]
