"""Document quality scoring with weak supervision, using only built-in DataFrame functions.

Each rule labels a document as good or bad, or abstains. All rules are treated as noisy: expectation-maximisation uses
their agreement to estimate each rule's accuracy on good and on bad documents (Dawid and Skene, "Maximum likelihood
estimation of observer error-rates using the EM algorithm", 1979). Documents are then classified by their posterior
probability of being good, so a single noisy rule does not reject a document that the other rules accept.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm.texts import SPACE, select_ids_and_texts, sql_let, split_words_sql
from tillstream.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Rule(NamedTuple):
    """Votes on a SQL ratio of `compute_signals` columns: positive within ``good``, negative outside ``tolerated``."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    @property
    def vote(self) -> str:
        """SQL expression for 1 (good), -1 (bad) or 0 (abstain). Abstains on short texts, where ratios are noisy."""
        return f"""CASE WHEN n_words < {MIN_WORDS} THEN 0
            WHEN {self.measure} BETWEEN {self.good[0]} AND {self.good[1]} THEN 1
            WHEN {self.measure} NOT BETWEEN {self.tolerated[0]} AND {self.tolerated[1]} THEN -1 ELSE 0 END"""


RULES = (
    Rule("word_length", "word_chars / n_words", (4, 7), (3, 10)),
    Rule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.1)),
    Rule("letters", "n_letters / word_chars", (0.9, 1), (0.8, 1)),
    Rule("letterless_words", "n_letterless_words / n_words", (0, 0.05), (0, 0.2)),
    Rule("short_words", "n_short_words / n_words", (0.15, 0.6), (0.08, 0.75)),
    Rule("capitals", "n_capitals / word_chars", (0, 0.1), (0, 0.3)),
    Rule("digits", "n_digits / word_chars", (0, 0.05), (0, 0.15)),
    Rule("sentence_ends", "n_ended_lines / n_lines", (0.9, 1), (0.5, 1)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.3)),
    Rule("repeated_words", "n_repeat_words / n_words", (0, 0.15), (0, 0.35)),
)


class LabelModel(NamedTuple):
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def evidence(self) -> list[dict[int, float]]:
        """Each vote's contribution to the log-odds of being good, per rule. Clamped at zero to prevent sign flips."""
        return [
            {
                1: max(math.log(sensitivity / (1 - specificity)), 0),
                0: 0,
                -1: min(math.log((1 - sensitivity) / specificity), 0),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]


# Priors and their weight in documents. Accuracy on bad documents is low because each rule misses most kinds of defect.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_ON_GOOD = 0.97
_ASSUMED_ON_BAD = 0.3
_PRIOR_PSEUDO_COUNT = 10


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the `compute_signals` columns plus ``base_failed``, rule ``votes``, ``quality_probability`` and ``kept``.

    A text fails the base check if it has fewer than `MIN_WORDS` words or over `MAX_REPEATED_PERCENT` percent repeated
    words. Otherwise it is kept if its probability, under a model fitted on all rows, is at least ``min_probability``.

    Returns one row per input row, including duplicates and null ids. Null or empty text has zero counts and fails.
    """
    votes_df = materialize(compute_signals(docs)).select(
        "*",
        *named_columns(
            base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
            votes=f"array({', '.join(rule.vote for rule in rules)})",
        ),
    )
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of the number of documents.
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    terms = [
        f"CASE votes[{rule_index}] WHEN 1 THEN {weights[1]}D WHEN -1 THEN {weights[-1]}D ELSE 0 END"
        for rule_index, weights in enumerate(model.evidence)
    ]
    probability = f"1 / (1 + exp(-({model.prior_log_odds}D + {' + '.join(terms)})))"
    return votes_df.select(
        "*", *named_columns(quality_probability=probability)
    ).selectExpr(
        "*", f"NOT base_failed AND quality_probability >= {min_probability} AS kept"
    )


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over the full text of each row, computed without a shuffle.

    ``word_chars`` counts code points in words. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate
    an earlier one. ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    parsed_df = select_ids_and_texts(docs).select(
        "*",
        *named_columns(
            words=split_words_sql("text"),
            lines=rf"filter(split(text, '\n'), line -> line RLIKE r'[^{SPACE}]')",
            non_letters=rf"regexp_replace(text, r'[\p{{L}}{SPACE}\p{{M}}]+', '')",
        ),
    )
    word_chars = "length(concat_ws('', words))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": word_chars,
        "n_symbols": "regexp_count(non_letters, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count("words"),
        "n_lines": "size(lines)",
        "n_ended_lines": r"""size(filter(lines, line -> right(rtrim(line), 3) RLIKE r'[.!?"。！？]'))""",
        "n_letters": f"{word_chars} - length(non_letters)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_digits": r"regexp_count(non_letters, r'\p{Nd}')",
        "n_short_words": "size(filter(words, word -> length(word) <= 3))",
        "n_letterless_words": rf"regexp_count(' ' || text, r'[{SPACE}][^\p{{L}}{SPACE}]++(?!\p{{L}})')",
    }
    return parsed_df.select(
        "doc_id",
        *named_columns(
            **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
        ),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the document count for each vote pattern."""

    def smoothed_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior * _PRIOR_PSEUDO_COUNT) / (
            successes + failures + _PRIOR_PSEUDO_COUNT
        )

    model = LabelModel(
        _ASSUMED_GOOD_SHARE,
        (_ASSUMED_ON_GOOD,) * rule_count,
        (_ASSUMED_ON_BAD,) * rule_count,
    )
    sorted_patterns = sorted(pattern_counts.items())
    total = sum(pattern_counts.values())
    for _ in range(max_iter):
        rule_weights, total_good = model.evidence, 0.0
        good_counts, bad_counts = (
            [dict.fromkeys((1, 0, -1), 0.0) for _ in range(rule_count)]
            for _ in range(2)
        )
        for votes, count in sorted_patterns:
            log_odds = model.prior_log_odds + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes, strict=True)
            )
            expected_good = count * (1 + math.tanh(log_odds / 2)) / 2
            total_good += expected_good
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += expected_good
                bad_counts[rule_index][vote] += count - expected_good
        prev_accuracies = model.accuracy_on_good + model.accuracy_on_bad
        model = LabelModel(
            smoothed_rate(total_good, total - total_good, _ASSUMED_GOOD_SHARE),
            tuple(
                smoothed_rate(votes[1], votes[-1], _ASSUMED_ON_GOOD)
                for votes in good_counts
            ),
            tuple(
                smoothed_rate(votes[-1], votes[1], _ASSUMED_ON_BAD)
                for votes in bad_counts
            ),
        )
        if (
            math.dist(prev_accuracies, model.accuracy_on_good + model.accuracy_on_bad)
            < 1e-7
        ):
            break
    return model


def _repeated_word_count(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a BIGINT (hash in the
    high bits, position in the low bits). Only trigrams with a duplicate hash are then compared as text.
    """

    def duplicates_sql(items: str, key_template: str) -> str:
        current_key, prev_key, next_key = map(
            key_template.format,
            ("item", "get(sorted, place - 1)", "get(sorted, place + 1)"),
        )
        return sql_let(
            "sorted",
            f"sort_array({items})",
            f"filter(sorted, (item, place) -> {current_key} IN ({prev_key}, {next_key}))",
        )

    trigram = f"{words}[place], {words}[place + 1], {words}[place + 2]"
    starts = f"slice({words}, 1, greatest(size({words}) - 2, 0))"
    packed = f"transform({starts}, (word, place) -> shiftleft(bigint(hash({trigram})), 32) + place)"
    candidates = f"transform({duplicates_sql(packed, 'shiftright({}, 32)')}, item -> int(item & {2**31 - 1}))"
    trigrams = f"transform({candidates}, place -> struct(concat_ws(' ', {trigram}) AS run, place AS place))"
    covered = f"transform({duplicates_sql(trigrams, '{}.run')}, item -> sequence(item.place, item.place + 2))"
    return f"size(array_distinct(flatten({covered})))"
