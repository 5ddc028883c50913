"""Quality rules as weak supervision: rules vote on a text or abstain, and a posterior decides.

No single rule rejects a text. Expectation-maximisation over the counts of vote patterns
estimates how often each rule votes which way on good and on bad texts; the posterior
probability of good quality then weighs all votes. Everything is DataFrame expressions; only the
pattern counts, at most three to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math
from copy import deepcopy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]"
GOOD, ABSTAIN, BAD = 1, 0, -1
EM_STEPS = 50

#: rule -> (what speaks against a text, what speaks for it), over the signals of `text_signals`
RULES = {
    "length": ("n_words < 20", "n_words >= 80"),
    "repetition": ("n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.1 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "marked_words": ("n_marked_words > 0.1 * n_words", "n_marked_words <= 0.01 * n_words"),
    "lines": ("n_dup_lines >= 3 and n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    "capitals": ("n_capital_runs > 0.3 * n_words", "n_capital_runs < 0.05 * n_words"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words",
                    "word_chars between 3 * n_words and 10 * n_words"),
}
#: What is assumed before any text is seen: each class's share of the texts, and the shares of votes
#: against, abstentions and votes for that a rule casts on it. A bad text breaks few of the rules.
ASSUMED = {"bad": (0.1, {BAD: 0.2, ABSTAIN: 0.05, GOOD: 0.75}), "good": (0.9, {BAD: 0.0005, ABSTAIN: 0.0595, GOOD: 0.94})}

#: Number of texts that the assumption weighs as much as.
ASSUMED_TEXTS = 100


def _let(value: Column, body) -> Column:
    """`body(value)`, with `value` worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, its hash above its position, so that one sort brings equal
    windows together; the hash keeps 64 bits less those that the position needs. Windows of equal hashes
    count only if their words are equal too.
    """
    n = F.size(words) - 2
    bits = F.ceil(F.log2(F.greatest(n, F.lit(1)) + 1)).cast("int")

    def covered(sorted_windows, bits):
        def same(x, i):
            return F.call_function("shiftright", x, bits) == F.call_function("shiftright", F.get(sorted_windows, i), bits)

        def either(holds):
            return F.coalesce(holds(-1), F.lit(False)) | F.coalesce(holds(1), F.lit(False))

        alike = F.filter(sorted_windows, lambda x, i: either(lambda step: same(x, i + step)))
        places = F.transform(alike, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int"))

        def same_words(p, q):
            return (F.get(words, p) == F.get(words, q)) & (F.get(words, p + 1) == F.get(words, q + 1)) & (F.get(words, p + 2) == F.get(words, q + 2))

        starts = _let(places, lambda at: F.array_sort(F.filter(at, lambda p, i: either(lambda step: same_words(p, F.get(at, i + step))))))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - p, F.lit(3))).cast("long")),
            F.lit(0).cast("long"), lambda a, x: a + x))

    windows = F.transform(F.slice(words, 1, F.greatest(n, F.lit(0))), lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long")))
    return F.when(n < 2, F.lit(0).cast("long")).otherwise(
        _let(F.sort_array(windows), lambda s: _let(bits, lambda b: covered(s, b))))


def text_signals(text: Column | str) -> Column:
    """Counts over a whole text that the rules read, as a struct of longs; zeros for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = F.filter(F.split(text, SPACE + "+"), lambda x: x != "")

    def signals(w):
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(f"[#*$%&|<>]({SPACE}|$)")).cast("long").alias("n_marked_words"),
            _repeated_words(w).alias("n_repeat_words"),
            F.regexp_count(text, F.lit("\\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
            _let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return _let(words, signals)


def rule_votes(signalled: DataFrame, signals: str = "signals") -> DataFrame:
    """`signalled` with a column `votes`: per rule -1 against the text, 1 for it, or 0. It replaces one of that name."""
    def vote(against, in_favour):
        return (F.when(F.expr(against), BAD).when(F.expr(in_favour), GOOD).otherwise(ABSTAIN))

    flat = signalled.select(F.struct(*[c for c in signalled.columns if c != "votes"]).alias("row"), f"{signals}.*")
    return flat.select("row.*", F.array(*[vote(*r) for r in RULES.values()]).alias("votes"))


def fit_rules(voted: DataFrame) -> list[dict[int, float]]:
    """Log odds of good quality that each vote of each rule adds; the last entry, at 0, is the prior's."""
    patterns = [(r["votes"], r["n"]) for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    counts = {c: [{v: ASSUMED_TEXTS * share * p for v, p in votes.items()} for _ in RULES] for c, (share, votes) in ASSUMED.items()}
    assumed = deepcopy(counts)

    def odds():
        size = {c: sum(counts[c][0].values()) for c in counts}
        return [{v: math.log(good[v] / size["good"]) - math.log(bad[v] / size["bad"]) for v in good}
                for good, bad in zip(counts["good"], counts["bad"])] + [{0: math.log(size["good"] / size["bad"])}]

    for _ in range(EM_STEPS):
        model, counts = odds(), deepcopy(assumed)
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-model[-1][0] - sum(model[k][v] for k, v in enumerate(votes))))
            for k, v in enumerate(votes):
                counts["good"][k][v] += n * good
                counts["bad"][k][v] += n * (1 - good)
    return odds()


def good_probability(votes: Column | str, model: list[dict[int, float]]) -> Column:
    """Posterior probability that a text with these votes is good."""
    votes = F.col(votes) if isinstance(votes, str) else votes
    total = F.lit(model[-1][0])
    for k, weight in enumerate(model[:-1]):
        total += F.when(votes[k] == BAD, weight[BAD]).when(votes[k] == GOOD, weight[GOOD]).otherwise(weight[ABSTAIN])
    return 1 / (1 + F.exp(-total))
