"""PageRank stops iterating on the parts of a graph that have converged."""

import numpy as np

from tellerline.graphs import rank
from tests.comparing import collect_sorted


def test_large_hub_does_not_delay_convergence(spark, cramped, monkeypatch):
    calls, original_pin = [], rank.pin
    monkeypatch.setattr(
        rank,
        "pin",
        lambda df, **metrics: calls.append(1) or original_pin(df, **metrics),
    )
    size = 20_000
    ring_and_hub = f"stack(2, (id + 1) % {size}, 9, {size}L, 1)"
    scores = rank.page_rank(spark.range(size).selectExpr("id", ring_and_hub))

    ring_score = 0.15 / (1 - 0.85 * 0.9)
    expected = np.array([ring_score] * size + [0.15 + 0.85 * 0.1 * ring_score * size])
    np.testing.assert_allclose(
        [score for _, score in collect_sorted(scores)], expected / expected.mean(), 0.01
    )
    assert len(calls) <= 6
