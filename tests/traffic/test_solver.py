"""Test that solver iterations shuffle only the entities that cannot be eliminated."""

import numpy as np
import pytest

from tests.building import values
from tests.traffic.measuring import traffic
from touchline.operators import ridge
from touchline.session import checkpointed


def test_solver_iteration_does_not_shuffle_players(spark, monkeypatch):
    shuffled_row_counts = []

    def checkpoint_with_metrics(state):
        with traffic(spark) as metrics:
            checkpointed_df = checkpointed(state)
        shuffled_row_counts.append(metrics.shuffled_rows)
        return checkpointed_df

    monkeypatch.setattr(ridge, "checkpointed", checkpoint_with_metrics)
    columns = ("id div 3 AS left", "-1 - id % 4 AS right", "id % 7 AS value")
    assert (
        ridge.fit_paired_effects(spark.range(6000).selectExpr(*columns), 1, 10).count()
        == 2004
    )
    assert 0 < shuffled_row_counts[-1] < 200


@pytest.mark.parametrize("sign", [-1, 1])
def test_effects_match_closed_form_when_players_span_blocks(spark, monkeypatch, sign):
    monkeypatch.setattr(ridge, "_BLOCK_BITS", 3)
    rows = [(n // 3, 8 + n % 4, n * n % 11) for n in range(24)]
    design_matrix = np.zeros((len(rows), 12))
    for i, (left, right, _) in enumerate(rows):
        design_matrix[i, [left, right]] = 1, sign
    targets = np.array([value for _, _, value in rows])
    normal_matrix = design_matrix.T @ design_matrix + 3 * np.eye(12)
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ (targets - targets.mean())
    )

    observations = spark.createDataFrame(rows, "left int, right int, value int")
    fitted = values(ridge.fit_paired_effects(observations, sign, 3), "entity effect")
    assert [effect for _, effect in fitted] == pytest.approx(expected, abs=1e-7)
