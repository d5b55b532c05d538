"""The score of a text against the sum over all of its terms and their pairs."""

import numpy as np
import pytest

from txnspark.llm import toxicity


def test_score_follows_from_known_terms_and_their_pairs():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, (toxicity.TERMS, toxicity.FACTORS + 1)).astype(np.float32)
    weights[::3] = 0  # terms that were not learnt
    text = b"Some made-up words, and somewhat longer wordings; words again"
    terms = np.concatenate([toxicity.word_terms(w) for w in toxicity.text_words(text)])
    own = weights[terms[terms % 3 != 0]].astype(np.float64)
    by = toxicity.scale(len(own))
    pairs = sum(own[i, 1:] @ own[j, 1:] for i in range(len(own)) for j in range(i))
    want = 1 / (1 + np.exp(-(0.2 + own[:, 0].sum() * by + pairs * by ** 2)))
    assert toxicity.FactorizationMachine(0.2, weights).score(text) == pytest.approx(want, abs=1e-6)
