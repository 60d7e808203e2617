"""The stored n-gram model against probabilities worked out from plain counts."""

from collections import Counter

import numpy as np
import pytest

from transitprep.llm.ngram_model import DISCOUNT, fit_language_model

DOCS = "doc_id long, text string"


def tokens(text):
    return [*(text or "").lower().split(), None]


def plain_model(texts):
    """log10 probability of a text: each order's discounted share, plus what it leaves to the order below."""
    seen = Counter(tuple(t[i:i + n]) for t in map(tokens, texts) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = [g for g in seen if len(g) == 1]
    total = sum(seen[g] for g in words)
    followers = Counter()
    kinds = Counter()
    for gram, count in seen.items():
        followers[gram[:-1]] += count
        kinds[gram[:-1]] += 1

    def probability(context, word):
        if not context:
            return (seen[(word,)] + 0.5) / (total + 0.5 * (len(words) + 1))
        shorter = probability(context[1:], word)
        if not followers[context]:
            return shorter
        return (max(seen[(*context, word)] - DISCOUNT, 0) + DISCOUNT * kinds[context] * shorter) / followers[context]

    return lambda text: sum(np.log10(probability(tuple(t[max(0, i - 2):i]), t[i])) for t in [tokens(text)] for i in range(len(t)))


def test_scores_equal_plain_counts(spark):
    # Made-up texts of few words, so that many pairs and triples repeat.
    rng = np.random.default_rng(5)
    texts = [None, "", "One", *(" ".join(rng.choice(list("abcdefghij"), rng.integers(1, 60), p=np.arange(1, 11) / 55)) for _ in range(60))]
    new = [*texts[::3], "a b unseen c d", "unseen", "j i h j i h"]
    model = fit_language_model(spark.createDataFrame(list(enumerate(texts)), DOCS))
    expected = plain_model(texts)
    for row in model.score(spark.createDataFrame(list(enumerate(new)), DOCS)).collect():
        # Each stored value is rounded to a 32nd, and builds on the rounded ones of the order below.
        assert row.score == pytest.approx(expected(new[row.doc_id]), abs=0.03 * row.n_tokens)


def test_no_training_texts(spark):
    model = fit_language_model(spark.createDataFrame([], DOCS))
    row = model.score(spark.createDataFrame([(1, "a b")], DOCS)).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and np.isfinite(row.score)
