"""Labels of words against a plain search for the best path over single words."""

import numpy as np
import pytest

from fieldpulse.llm import language


def value(scores, labels):
    return scores[np.arange(len(labels)), labels].sum() - language.SWITCH * (labels[1:] != labels[:-1]).sum()


def best_value(scores):
    total = scores[0]
    for row in scores[1:]:
        total = np.maximum(total, total.max() - language.SWITCH) + row
    return total.max()


def labels_of(scores, text_of):
    begins = language._steps(scores, text_of)
    counts = np.bincount(text_of[begins], minlength=text_of.max() + 1)
    labels = language._best_path(np.add.reduceat(scores, begins, axis=0), np.cumsum(counts) - counts, counts)
    return np.repeat(labels, np.diff([*begins, len(scores)])), len(begins)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_paths_are_as_good_as_over_single_words(spread):
    rng = np.random.default_rng(1)
    text_of = np.sort(rng.integers(0, 20, 3000))
    text_of = np.unique(text_of, return_inverse=True)[1]
    scores = rng.normal(size=(3000, 4)) * spread * language.SWITCH
    scores += np.repeat(rng.normal(size=(300, 4)), 10, axis=0) * language.SWITCH / 3
    labels, steps = labels_of(scores, text_of)
    for text in range(text_of.max() + 1):
        assert value(scores[text_of == text], labels[text_of == text]) == pytest.approx(best_value(scores[text_of == text]))
    assert steps <= 3000


def test_a_switch_between_words_that_fit_a_third_language_best():
    s = language.SWITCH
    scores = np.array([[0, -5 * s, -5 * s]] * 3 + [[-0.1 * s, -s, 0], [-s, -0.1 * s, 0]] + [[-5 * s, 0, -5 * s]] * 3)
    labels, steps = labels_of(scores, np.zeros(len(scores), int))
    assert list(labels) == [0, 0, 0, 0, 1, 1, 1, 1] and steps == 4
