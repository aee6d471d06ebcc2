"""Quality rules: text statistics, a fixed base filter and a learned list of reject rules.

The list is learned by sequential covering: a rule (a conjunction of thresholds) is grown on two
thirds of the labelled statistics, pruned on the rest, kept if it is precise there, and the
documents it covers are set aside before the next rule. The result is plain Spark conditions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from agroclimate.llm.common import WHITESPACE, map_texts, shared_table, with_row

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks"
)
#: What the rules may test: ratios of the statistics, so that a threshold means the same for any length.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}
SYMBOLS = "#*$%&|<>"
MARKS = "!?\"'()[]{}=+_~^@/;:"


def describe(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; words are runs without ASCII white space.

    ``n_repeat_words`` counts the words covered by three-word windows that occur twice or more;
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    words = text.encode().split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered_to = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered_to)
                covered_to = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (
        n,
        len(text) - sum(map(text.count, WHITESPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(set(words)),
        upper,
        sum(map(text.count, MARKS)),
    )


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Documents too short or too repetitive to keep, whatever the learned rules say."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


@dataclass(frozen=True)
class Cut:
    """``ratio <= threshold`` or, with ``above``, ``ratio > threshold``."""

    ratio: str
    above: bool
    threshold: float

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.ratio] > self.threshold) == self.above

    def column(self) -> Column:
        part, whole = RATIOS[self.ratio]
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return ratio > self.threshold if self.above else ratio <= self.threshold


def covered(rule: list[Cut], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (test.covers(values) for test in rule), np.ones(n, bool))


def grow(values: dict[str, np.ndarray], bad: np.ndarray, max_tests: int) -> list[Cut]:
    """Add the threshold with the highest information gain until only bad documents are covered."""
    rule, inside = [], np.ones(len(bad), bool)
    while len(rule) < max_tests and bad[inside].any() and not bad[inside].all():
        p0, n0 = bad[inside].sum(), inside.sum()
        best, best_gain = None, 0.0
        for ratio, column in values.items():
            cuts = np.unique(column[inside])
            if len(cuts) > 64:
                cuts = np.unique(np.quantile(cuts, np.linspace(0, 1, 65)))
            for threshold in (cuts[:-1] + cuts[1:]) / 2:
                over = inside & (column > threshold)
                for above, hit in ((True, over), (False, inside & ~over)):
                    p, n = bad[hit].sum(), hit.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = Cut(ratio, above, float(threshold)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.covers(values)
    return rule


def learn_rules(
    labelled: pd.DataFrame, *, min_precision: float = 0.9, max_rules: int = 16, max_tests: int = 4, seed: int = 7
) -> list[list[Cut]]:
    """Ordered reject rules from rows of ``STATISTICS`` and ``quality`` (0: bad, 1: good).

    Without any bad or any good row there is nothing to tell apart, and the list is empty.
    """
    bad = labelled["quality"].to_numpy() == 0
    values = {
        name: labelled[part].to_numpy(float) / np.maximum(labelled[whole].to_numpy(float), 1)
        for name, (part, whole) in RATIOS.items()
    }
    if bad.all():
        return []
    rules: list[list[Cut]] = []
    order = np.random.default_rng(seed).permutation(len(bad))
    left = np.ones(len(bad), bool)
    growing = np.zeros(len(bad), bool)
    growing[order[: -(-2 * len(bad) // 3)]] = True
    while len(rules) < max_rules and (bad & left).any():
        part = left & growing
        rule = grow({k: v[part] for k, v in values.items()}, bad[part], max_tests)

        def worth(tests: list[Cut]) -> float:
            hit = covered(tests, values, len(bad)) & left & ~growing
            good = (hit & ~bad).sum()
            return ((hit & bad).sum() - good) / hit.sum() if hit.any() else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = covered(rule, values, len(bad)) & left
        if not rule or not hit.any() or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def first_rule(rules: list[list[Cut]]) -> Column:
    """The 1-based number of the first rule that rejects a row of statistics; 0 if none does."""
    chosen = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(reduce(Column.__and__, (test.column() for test in rule)), k).otherwise(chosen)
    return chosen


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = 10_000,
) -> DataFrame:
    """Per document its id, ``text_key``, ``STATISTICS``, ``base_failed``, ``rule`` and ``kept``.

    Rules are learned from at most ``max_labelled`` documents with a quality label, chosen by a hash
    of their id; statistics and verdicts cover every whole text. A null text has no words and fails
    the base filter, as does an empty one. Repeated rows get a verdict each.
    """
    rows = with_row(docs, id_col, text_col).select("doc", "text_key", "text")
    added = ", ".join(f"{name} long" for name in STATISTICS)
    stats = shared_table(map_texts(rows, added, lambda: lambda text: [describe(text)]), "text-statistics")
    marked = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("doc"), "quality")
    labelled = (
        stats.where(~base_failed())
        .join(marked, "doc")
        .orderBy(F.xxhash64("doc"), "doc", "text_key", "quality")
        .limit(max_labelled)
        .select("quality", *STATISTICS)
        .toPandas()
    )
    judged = stats.withColumn("base_failed", base_failed()).withColumn("rule", first_rule(learn_rules(labelled)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)).withColumnRenamed("doc", id_col)
