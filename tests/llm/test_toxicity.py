"""The label model on made-up votes whose accuracies are known."""

import numpy as np

from mattrix.llm.toxicity import label_model


HITS, FALSE_ALARMS = [0.9, 0.7, 0.6, 0.5, 0.8], [0.02, 0.1, 0.05, 0.01, 0.2]


def made_up_votes(repeated):
    """Which rows are toxic, and five voters with known rates; a sixth repeats
    one of them."""
    rng = np.random.default_rng(0)
    toxic = rng.random(6000) < 0.3
    votes = [np.where(toxic, rng.random(6000) < h, rng.random(6000) < f) for h, f in zip(HITS, FALSE_ALARMS, strict=True)]
    votes.append(np.where(rng.random(6000) < 0.97, votes[repeated], ~votes[repeated]))
    return toxic, np.stack(votes, axis=1).astype(float)


def test_accuracies_are_found_without_labels():
    toxic, votes = made_up_votes(repeated=3)
    posterior = label_model(votes).posterior
    assert ((posterior > 0.5) == toxic).mean() > max((v == toxic).mean() for v in votes.T) + 0.01
    assert np.allclose(np.average(votes, axis=0, weights=posterior)[:5], HITS, atol=0.05)
    assert np.allclose(np.average(votes, axis=0, weights=1 - posterior)[:5], FALSE_ALARMS, atol=0.05)


def test_a_voter_that_repeats_another_is_noticed():
    correlations = label_model(made_up_votes(repeated=2)[1]).correlations
    assert correlations[2, 5] > 0.7 and abs(correlations[2, :5][[0, 1, 3, 4]]).max() < 0.2


def test_no_votes_make_nothing_toxic():
    assert (label_model(np.zeros((5, 3))).posterior < 0.5).all() and len(label_model(np.zeros((4, 0))).posterior) == 4
