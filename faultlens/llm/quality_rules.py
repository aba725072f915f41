"""Document quality rules used as labeling functions for weak supervision.

Each rule votes good, votes poor or abstains. No labels are needed: expectation-maximisation estimates each rule's
vote distribution per class from the agreement between rules (Dawid and Skene, 1979). A document is then scored by
its posterior probability of being good, so that a single unreliable rule cannot reject it.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import (
    TextBatch,
    TokenizedBatch,
    byte_class,
    offsets_to_segment_ids,
    make_text_udf,
)
from faultlens.llm.frames import with_struct_fields

GOOD, ABSTAIN, POOR = 1, 0, -1
# Distinct vote patterns are collected to the driver, so cap them at 3 ** MAX_RULES.
MAX_RULES = 12

_COUNTED_BYTE_CLASSES = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_plain_words",
    *_COUNTED_BYTE_CLASSES,
)
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_LINE_BYTES = byte_class(b"\n", negate=True)
_LOWERCASE_BYTES = byte_class(
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
)
_REPEAT_NGRAM_SIZE = 3

# Prior pseudo-counts for a rule's poor, abstain and good votes on a good document.
_PRIOR_VOTES = np.array([0.5, 2.0, 3.5])
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-9


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the rules, computed over the full text. Overwrites columns of the same names.

    Words are split on ASCII whitespace and lines on line feeds. All counts are 0 for null or empty text.

    - ``n_words``, ``word_chars``: word count and total word length in code points
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs at least twice in the text
    - ``n_plain_words``: words that start and end with a lowercase letter or a non-ASCII character
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits``, ``n_punctuation``: ASCII character counts
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            _compute_signals, ", ".join(f"{name} long" for name in _SIGNAL_COLUMNS)
        )("text"),
    )


def vote(is_good: Column, is_poor: Column) -> Column:
    """Build a rule's vote column. The rule abstains when both conditions are false or null."""
    return F.when(is_poor, POOR).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules over the ``with_text_signals`` columns, suited to prose with space-delimited words."""

    def ratio_rule(
        numerator: str, denominator: str, good_below: float, poor_above: float
    ) -> Column:
        ratio = F.try_divide(numerator, denominator)
        return vote(ratio < good_below, ratio > poor_above)

    n_words = F.col("n_words")
    mean_word_length = F.try_divide("word_chars", n_words)
    plain_ratio = F.try_divide("n_plain_words", n_words)
    return {
        "length": vote(n_words >= 100, n_words < 20),
        "word_length": vote(
            mean_word_length.between(4, 7.5), ~mean_word_length.between(3, 10)
        ),
        "plain_words": vote(plain_ratio > 0.6, plain_ratio < 0.45),
        "symbols": ratio_rule("n_symbols", "n_words", 0.02, 0.1),
        "punctuation": ratio_rule("n_punctuation", "word_chars", 0.07, 0.12),
        "capitals": ratio_rule("n_capitals", "word_chars", 0.08, 0.3),
        "digits": ratio_rule("n_digits", "word_chars", 0.03, 0.2),
        "repeated_lines": ratio_rule("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_words": ratio_rule("n_repeat_words", "n_words", 0.15, 0.35),
    }


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``likelihoods[label, rule, vote + 1]`` is P(vote | label), for poor (0) or good (1)."""

    rules: Mapping[str, Column]
    good_share: float
    likelihoods: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_poor = self.likelihoods[0] * (1 - self.good_share)
        p_good = self.likelihoods[1] * self.good_share
        correct = p_poor[:, POOR + 1] + p_good[:, GOOD + 1]
        incorrect = p_poor[:, GOOD + 1] + p_good[:, POOR + 1]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    def judge(self, signals: DataFrame) -> DataFrame:
        """Add or overwrite ``quality_probability`` and ``objections`` (the names of the rules that voted poor).

        Rows are scored independently, so duplicates get identical results and empty input gives empty output. With
        the default rules, null or empty text gets a poor vote from the length rule and all other rules abstain.
        """
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, log_ratios in zip(
            self.rules.values(), np.log(self.likelihoods[1] / self.likelihoods[0])
        ):
            log_odds += F.lit(log_ratios.tolist())[rule + 1]
        failed_rules = F.array_compact(
            F.array(*(F.when(rule == POOR, name) for name, rule in self.rules.items()))
        )
        return signals.withColumns(
            {
                "quality_probability": 1 / (1 + F.exp(-log_odds)),
                "objections": failed_rules,
            }
        )


def fit_label_model(
    signals: DataFrame, rules: Mapping[str, Column] | None = None
) -> LabelModel:
    """Estimate rule reliability from all rows. Spark counts the vote patterns, and EM runs on those counts only.

    A rule is any integer column: positive votes good, negative votes poor, and zero or null abstains. Rows are not
    deduplicated. On empty input, every rule keeps the same prior reliability.
    """
    rules = default_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    rules = {name: vote(rule > 0, rule < 0) for name, rule in rules.items()}
    pattern_counts = (
        signals.groupBy(F.array(*rules.values()).alias("votes")).count().toArrow()
    )
    votes = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    return LabelModel(
        rules,
        *_expectation_maximisation(
            votes[order], pattern_counts["count"].to_numpy()[order]
        ),
    )


def _expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    one_hot = votes[:, :, None] == np.array([POOR, ABSTAIN, GOOD])
    # Initialise patterns with no poor votes as likely good. This fixes which latent class is the good one.
    posterior = 0.9 * 0.3 ** (votes == POOR).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - posterior, posterior]) * counts
        priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        vote_counts = (
            np.einsum("tp,prv->trv", weights, one_hot)
            + np.stack([_PRIOR_VOTES[::-1], _PRIOR_VOTES])[:, None]
        )
        likelihoods = vote_counts / vote_counts.sum(axis=2, keepdims=True)

        log_odds = np.log(priors[1] / priors[0]) + np.einsum(
            "prv,rv->p", one_hot, np.log(likelihoods[1] / likelihoods[0])
        )
        posterior, prev_posterior = (1 + np.tanh(log_odds / 2)) / 2, posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=_TOLERANCE):
            break
    return float(priors[1]), likelihoods


def _compute_signals(texts: TextBatch) -> dict[str, np.ndarray]:
    words = TokenizedBatch(texts)
    lines = TokenizedBatch(texts, _LINE_BYTES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, duplicate_lines = lines.repeats(1)

    is_repeated = np.zeros(len(words), dtype=bool)
    repeat_starts = np.concatenate(words.repeats(_REPEAT_NGRAM_SIZE))
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + offset] = True
    is_lowercase = texts.marks(_LOWERCASE_BYTES)
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.ends - words.starts)
        - texts.count(_CONTINUATION_BYTES),
        "n_lines": lines.total(has_word),
        "n_dup_lines": np.bincount(
            offsets_to_segment_ids(lines.bounds)[
                duplicate_lines[has_word[duplicate_lines]]
            ],
            None,
            len(texts),
        ),
        "n_repeat_words": words.total(is_repeated),
        "n_plain_words": words.total(
            is_lowercase[words.starts] & is_lowercase[words.ends - 1]
        ),
        **{name: texts.count(table) for name, table in _COUNTED_BYTE_CLASSES.items()},
    }
