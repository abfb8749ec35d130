"""Tests comparing models with exact solutions, and with simple baselines on held-out gameweeks."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import create_dataframe, squads, values
from touchline.models import appearances, goals, prices, queries
from touchline.models.recommend import recommend_players
from touchline.models.styles import STYLE_FEATURES, cluster_player_styles
from touchline.schemas import PLAYERS
from touchline.squads.picks import get_final_picks


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def assert_probability_quality(labels: pd.Series, probabilities: pd.Series) -> None:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    assert u_statistic / (positives * negatives) >= 0.8
    assert abs(probabilities.mean() - labels.mean()) <= 0.05
    assert probabilities.between(0, 1).all()


def exact_effects(left, right, targets, sign: int) -> pd.Series:
    codes, entities = pd.factorize(pd.concat([left, right]))
    design = np.zeros((len(left), len(entities)))
    design[np.arange(len(left)), codes[: len(left)]] = 1
    design[np.arange(len(left)), codes[len(left) :]] = sign
    normal_matrix = design.T @ design + 10 * np.eye(len(entities))
    return pd.Series(
        np.linalg.solve(normal_matrix, design.T @ (targets - targets.mean())), entities
    )


def exact_styles(players: pd.DataFrame) -> pd.DataFrame:
    eligible = players[players.minute_play >= 450].set_index("code")
    rates = (
        eligible[list(STYLE_FEATURES)]
        .astype(float)
        .mul(90 / eligible.minute_play, axis=0)
        .dropna()
    )
    return (rates - rates.mean()) / rates.std(ddof=0)


@pytest.fixture(params=["odd", "medium"])
def data(request):
    return request.getfixturevalue(request.param)


def test_club_ratings_match_closed_form_solution(spark, data):
    games = table(data.fixtures.where("event <= 29 AND h_team != a_team"))
    games = games.dropna(subset=["h_score", "a_score"])
    strengths = exact_effects(
        games.h_team, games.a_team, games.h_score - games.a_score, sign=-1
    )
    actual = table(queries.club_strength_ratings(spark, data.folder)).set_index("team")
    assert dict(actual.matches) == Counter([*games.h_team, *games.a_team])
    assert dict(actual.rating) == pytest.approx(dict(1000 + 100 * strengths), abs=1e-4)


def test_adjusted_points_match_closed_form_solution(spark, data):
    games = table(data.histories.where("minutes_played >= 60"))
    games = games.dropna(subset=["points", "opponent_team"])
    effects = exact_effects(
        games.player_code, games.opponent_team, games.points, sign=1
    )
    actual = table(queries.opponent_adjusted_points(spark, data.folder)).set_index(
        "player_code"
    )
    assert dict(actual.raw_mean) == pytest.approx(
        dict(games.groupby("player_code").points.mean())
    )
    expected = games.points.mean() + effects.loc[list(actual.index)]
    assert dict(actual.adjusted_points) == pytest.approx(dict(expected), abs=1e-6)


@pytest.mark.parametrize("dataset", ["odd", "large"])
def test_similar_players_have_high_nearest_neighbour_recall(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    players = table(data.players).dropna(subset=["element_type"])
    styles = exact_styles(players)
    neighbours_by_player = defaultdict(list)
    for code, _, neighbour, distance in values(
        queries.similar_players(spark, data.folder)
    ):
        neighbours_by_player[code].append((distance, neighbour))

    hits = []
    for _, group in styles.groupby(players.set_index("code").element_type):
        vectors, index_by_code = group.to_numpy(), {
            code: i for i, code in enumerate(group.index)
        }
        for code, vector in zip(group.index, vectors):
            distances, neighbours = (
                np.linalg.norm(vectors - vector, axis=1),
                neighbours_by_player[code],
            )
            assert neighbours == sorted(neighbours)
            assert len({neighbour for _, neighbour in neighbours} - {code}) == min(
                5, len(vectors) - 1
            )
            exact_distances = distances[
                [index_by_code[neighbour] for _, neighbour in neighbours]
            ]
            assert np.allclose(
                exact_distances,
                [distance for distance, _ in neighbours],
                rtol=1e-7,
                atol=1e-12,
            )
            hits.extend(exact_distances <= np.sort(distances)[len(neighbours)] + 1e-12)
    assert np.mean(hits) >= 0.97


def test_style_clusters_have_low_inertia_and_report_centroid_distances(spark, medium):
    styles = exact_styles(table(medium.players))
    assignments = table(queries.player_style_clusters(spark, medium.folder)).set_index(
        "player_code"
    )
    assignments = assignments.sort_index()
    offsets = styles - styles.groupby(assignments.cluster).transform("mean")
    assert dict(assignments.distance) == pytest.approx(
        dict(np.sqrt((offsets**2).sum(axis=1)))
    )
    assert list(assignments.cluster.unique()) == list(range(6))
    assert (assignments.distance**2).sum() <= 0.4 * (styles**2).to_numpy().sum()


@pytest.mark.parametrize("count", [0, 1, 9])
def test_identical_styles_form_one_cluster(spark, tmp_path, count):
    rows = [
        {"code": n, "minute_play": 700 * n, **dict.fromkeys(STYLE_FEATURES, n)}
        for n in range(1, count + 1)
    ]
    clusters_df = cluster_player_styles(
        create_dataframe(spark, PLAYERS, rows), str(tmp_path)
    )
    assert values(clusters_df, "cluster distance") == [(0, 0.0)] * count


def test_expected_points_outperform_mean_baseline(spark, medium):
    histories = table(medium.histories).dropna(subset=["event", "points"])
    predictions = table(queries.expected_points_model(spark, medium.folder))
    assert len(predictions) == (histories.event >= 25).sum()
    baseline_rmse = rmse(
        predictions.actual_points, histories.points[histories.event < 25].mean()
    )
    assert (
        rmse(predictions.actual_points, predictions.predicted_points)
        <= 0.96 * baseline_rmse
    )


def test_playing_time_model_meets_auc_and_calibration_thresholds(spark, medium):
    predictions = table(queries.playing_time_model(spark, medium.folder))
    assert_probability_quality(predictions.played, predictions.probability)


def test_price_rise_model_meets_auc_and_calibration_thresholds(spark, medium):
    predictions = table(queries.price_rise_model(spark, medium.folder))
    assert_probability_quality(predictions.rose, predictions.probability)


def test_expected_goals_outperform_mean_baseline(spark, large):
    fixtures = table(large.fixtures)
    score_columns = ["h_score", "a_score"]
    predictions = table(queries.match_goals_model(spark, large.folder))
    assert len(predictions) == (fixtures.event >= 25).sum()
    assert predictions[predictions.event > 29][score_columns].isna().all(axis=None)

    played = predictions.dropna(subset=score_columns)
    baseline_rmse = rmse(
        played[score_columns],
        fixtures[fixtures.event < 25][score_columns].dropna().mean(axis=None),
    )
    expected_goals = played[["expected_home_goals", "expected_away_goals"]]
    assert rmse(played[score_columns], expected_goals) <= 0.98 * baseline_rmse


def alter_outcomes_from(df, event: int, *columns: str):
    """Perturb the given outcome columns from gameweek `event` onwards."""
    should_alter = col("event") >= event
    return df.withColumns(
        {c: when(should_alter, 77 - col(c)).otherwise(col(c)) for c in columns}
    )


def assert_same_forecasts(
    first, second, key_columns: list[str], columns: list[str]
) -> None:
    first, second = (
        table(df).sort_values(key_columns)[columns].to_numpy() for df in (first, second)
    )
    assert len(first) and np.isfinite(first).all()
    assert np.allclose(first, second)


@pytest.mark.parametrize(
    "model", [appearances.expected_points, appearances.playing_time]
)
def test_match_forecasts_have_no_leakage_from_target_gameweek(odd, tmp_path, model):
    perturbed_df = alter_outcomes_from(odd.histories, 27, "points", "minutes_played")
    results = [
        model(histories_df, odd.fixtures, odd.players, f"{tmp_path}/{run}").where(
            "event <= 27"
        )
        for run, histories_df in enumerate([odd.histories, perturbed_df])
    ]
    assert_same_forecasts(
        *results, ["player_code", "fixture_code"], results[0].columns[-1:]
    )


def test_price_forecasts_have_no_leakage_from_later_gameweeks(odd, tmp_path):
    perturbed_df = alter_outcomes_from(
        odd.histories, 27, "price", "points", "transfers_balance"
    )
    results = [
        prices.predict_price_rises(histories_df, f"{tmp_path}/{run}").where(
            "event < 27"
        )
        for run, histories_df in enumerate([odd.histories, perturbed_df])
    ]
    assert_same_forecasts(*results, ["player_code", "event"], ["probability"])


def test_goal_forecasts_have_no_leakage_from_held_out_scores(odd, tmp_path):
    perturbed_df = alter_outcomes_from(odd.fixtures, 25, "h_score", "a_score")
    results = [
        goals.predict_match_goals(fixtures_df, odd.teams, f"{tmp_path}/{run}")
        for run, fixtures_df in enumerate([odd.fixtures, perturbed_df])
    ]
    assert_same_forecasts(
        *results, ["code"], ["expected_home_goals", "expected_away_goals"]
    )


def test_probability_is_one_half_without_training_data(odd, tmp_path):
    predictions_df = prices.predict_price_rises(
        odd.histories, f"{tmp_path}/model", holdout_from=1
    )
    assert np.allclose(table(predictions_df).probability, 0.5)


def test_recommendations_outperform_popularity_baseline(spark, large):
    owned = defaultdict(set)
    held_out = defaultdict(set)
    for squad, event, code in values(
        get_final_picks(large.picks), "squad_id event player_code"
    ):
        (owned if event <= 28 else held_out)[squad].add(code)
    owner_counts = Counter(code for codes in owned.values() for code in codes)
    most_owned = sorted(owner_counts, key=lambda code: (-owner_counts[code], code))[
        :100
    ]
    baseline = {
        squad: [c for c in most_owned if c not in codes][:10]
        for squad, codes in owned.items()
    }

    recommendations = defaultdict(list)
    scores = defaultdict(list)
    for squad, _, code, score in values(queries.recommend_players(spark, large.folder)):
        recommendations[squad].append(code)
        scores[squad].append(score)
    assert recommendations.keys() == owned.keys()
    assert all(
        len(set(recommendations[s]) & owner_counts.keys() - owned[s]) == 10
        for s in owned
    )
    assert all(
        squad_scores == sorted(squad_scores, reverse=True)
        for squad_scores in scores.values()
    )

    def count_hits(suggestions: dict) -> int:
        return sum(
            len(held_out[squad].intersection(codes))
            for squad, codes in suggestions.items()
        )

    assert count_hits(recommendations) > 3 * count_hits(baseline)


def test_recommends_all_unowned_players_when_candidate_pool_is_small(spark):
    train_df = squads(spark, {1: [1, 2], 2: [2, 3, None], 3: [1, 2, 3]}, event=28)
    holdout_df = squads(spark, {1: [9], 4: [1]}, event=29)
    recommendations_df = recommend_players(train_df.union(holdout_df))
    assert values(recommendations_df, "squad_id place player_code") == [
        (1, 1, 3),
        (2, 1, 1),
    ]
