"""Quality rules as weak supervision: rules vote or abstain, and EM weighs them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self, statistics: str) -> Column:
        test = f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        for word in sorted(set(test.replace("(", " ").replace(")", " ").split())):
            if word.startswith("n_") or word == "word_chars":
                test = test.replace(f" {word} ", f" {statistics}.{word} ")
        return F.expr(test)


#: Conditions on the counts of :func:`binscore.llm.statistics.text_statistics`. Bad text
#: is bad in one way or another, so that a text passes one rule says little: rules vote
#: bad or abstain, and only the last one speaks for a text.
RULES = (
    Rule("length", "n_words < 10"),
    Rule("repetition", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "10 * n_upper > 4 * word_chars"),
    Rule("punctuation", "10 * n_marks > 5 * n_words"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    # A fifth of the words, and beyond 2,025 words 9 times their root: vocabularies of good text grow faster.
    Rule("vocabulary", "10 * n_distinct_words < 2 * n_words AND n_distinct_words * n_distinct_words < 81 * n_words"),
    Rule("prose", "false", "n_words >= 10 AND 100 * n_symbols <= n_words AND 10 * n_upper <= 4 * word_chars AND 10 * n_marks <= 5 * n_words"),
)


@dataclass(frozen=True)
class VoteModel:
    """Log odds of good text: the prior's, and what each vote of each rule adds."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def posterior(self, votes: Column) -> Column:
        """The probability that a text with these votes is good."""
        odds = F.lit(self.prior)
        for k, weight in enumerate(self.weights):
            vote = votes[k]
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def votes(statistics: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array with each rule's vote on the struct of counts in column ``statistics``."""
    return F.array(*[rule.vote(statistics) for rule in rules])


def fit_votes(voted: DataFrame, column: str = "votes", rules: tuple[Rule, ...] = RULES, rounds: int = 200) -> VoteModel:
    """Estimate by expectation-maximisation how far each rule can be trusted.

    Texts with equal votes are alike to the model, so it is fitted on the number of
    texts per pattern of votes: at most 3^rules rows reach the driver, whatever the
    size of the corpus. Good and bad text each have a probability of each vote by
    each rule. The start takes any bad vote as a sign of bad text. Pseudo-counts keep
    probabilities above 0, and keep every rule's votes at least neutral in their own
    direction; an empty corpus leaves the rules at what these say.
    """
    patterns = [(tuple(r[0]), r[1]) for r in voted.groupBy(column).count().collect()]
    kinds = (GOOD, ABSTAIN, BAD)
    good = {p: 0.05 if BAD in p else 0.95 for p, _ in patterns}
    prior, weights = 0.0, []
    for _ in range(rounds):
        sides = ([(p, n * good[p]) for p, n in patterns], [(p, n * (1 - good[p])) for p, n in patterns])
        totals = [sum(n for _, n in side) for side in sides]
        before, prior, weights = prior, math.log((totals[0] + 2) / (totals[1] + 1)), []
        for k in range(len(rules)):
            chance = []
            for side, total, pseudo in zip(sides, totals, ({GOOD: 1, ABSTAIN: 0.5, BAD: 0.02}, {GOOD: 0.5, ABSTAIN: 0.5, BAD: 0.5})):
                seen = dict.fromkeys(kinds, 0.0)
                for p, n in side:
                    seen[p[k]] += n
                chance.append({v: (seen[v] + pseudo[v]) / (total + sum(pseudo.values())) for v in kinds})
            weight = {v: math.log(chance[0][v] / chance[1][v]) for v in kinds}
            weights.append({GOOD: max(weight[GOOD], 0.0), ABSTAIN: weight[ABSTAIN], BAD: min(weight[BAD], 0.0)})
        for p, _ in patterns:
            good[p] = 1 / (1 + math.exp(-max(-500.0, prior + sum(w[v] for w, v in zip(weights, p)))))
        if abs(prior - before) < 1e-9:
            break
    return VoteModel(prior, tuple(weights))


def fails_base(statistics: str) -> Column:
    """Texts that no vote can save: under ten words, or over a fifth of them repeated."""
    return F.expr(f"{statistics}.n_words < 10 OR 100 * {statistics}.n_repeat_words > 20 * {statistics}.n_words")
