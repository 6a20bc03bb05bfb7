"""Text quality as a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root to
a node becomes a rule: a conjunction of comparisons such as ``capitals > 0.4 and
variety <= 0.6``. A logistic regression with an L1 penalty weighs the rules and
drops most of them. The rest compiles into one Spark column expression, so
scoring a corpus runs no Python and needs no model at run time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.decontaminate import words_of
from tallyframe.llm.text import stored, whole

TRAIN_ROWS = 20_000  # most labelled rows that a model is fitted on
TREES = 12
DEPTH = 3
PENALTY = 0.001

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "!#$%&*+/<=>@[\\]^_`{|}~"
DIGITS = "0123456789"

STATISTICS = ["chars", "words", "word_chars", "variety", "line_variety", "line_chars", "capitals", "symbols", "digits"]


def text_statistics(docs: DataFrame, text_col: str, *kept: str) -> DataFrame:
    """The ``kept`` columns and the statistics of each whole text; empty and null texts have 0 in all of them.

    The words, the lines and the marked text are columns of an inner projection,
    so each is made once however many statistics use it.
    """
    text = whole(F.col(text_col))
    # Every capital becomes an A, every symbol a # and every digit a 0; these are then counted.
    marked = F.translate(text, CAPITALS + SYMBOLS + DIGITS, "A" * len(CAPITALS) + "#" * len(SYMBOLS) + "0" * len(DIGITS))
    parts = docs.select(
        *kept, F.length(text).alias("size"), words_of(text).alias("word"), F.split(text, "\n").alias("line"), marked.alias("marked")
    )
    size = F.col("size")
    filled = lambda value: F.when(size > 0, value).otherwise(0.0)
    share = lambda mark: filled((size - F.length(F.replace("marked", F.lit(mark), F.lit("")))) / size)
    statistics = {
        "chars": size.cast("double"),
        "words": filled(F.size("word").cast("double")),
        "word_chars": filled(size / F.size("word")),
        "variety": filled(F.size(F.array_distinct("word")) / F.size("word")),
        "line_variety": filled(F.size(F.array_distinct("line")) / F.size("line")),
        "line_chars": filled(size / F.size("line")),
        "capitals": share("A"),
        "symbols": share("#"),
        "digits": share("0"),
    }
    return parts.select(*kept, *[value.alias(name) for name, value in statistics.items()])


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is greater, threshold) comparisons with its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(and_, [F.col(name) > cut if greater else F.col(name) <= cut for name, greater, cut in self.tests])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept on the log-odds scale."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 from the statistics' columns."""
        terms = [F.when(rule.holds(), rule.weight).otherwise(0.0) for rule in self.rules]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path of the trees in a model's printed description, one rule per inner or leaf node."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({test for _, test in path})))
        elif line.lstrip().startswith("Tree "):
            path = []
    return rules


def fit_rules(labelled: DataFrame, label_col: str = "label", statistics: list[str] = STATISTICS) -> RuleEnsemble:
    """Fit a rule ensemble to a small table of statistics and 0/1 labels.

    With no rows the score is 0.5 everywhere; with one class it is close to
    that class everywhere.
    """
    label = F.col(label_col).cast("double")
    rows = stored(labelled.where(label.isin(0.0, 1.0)).select(label.alias("label"), *statistics), "rule_training")
    total, positive = rows.agg(F.count("label"), F.sum("label")).first()
    if not positive or positive == total:
        return RuleEnsemble((), 0.0 if not total else 5.0 if positive else -5.0)
    vectors = rows.select("label", array_to_vector(F.array(*statistics)).alias("features"))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7
    ).fit(vectors)
    rules = [Rule(tests) for tests in sorted(tree_rules(forest.toDebugString, statistics))]
    held = F.array(*[F.when(rule.holds(), 1.0).otherwise(0.0) for rule in rules])
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(held).alias("features")))
    weighed = [Rule(rule.tests, float(w)) for rule, w in zip(rules, fitted.coefficients) if w]
    return RuleEnsemble(tuple(weighed), float(fitted.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """Score every document with rules learned from the labelled ones.

    ``labels`` holds the rows to learn from, by document id; null labels are
    skipped, and at most ``train_rows`` rows, chosen by a hash of the id, are
    used. Returns one row per document: the id, ``score`` (0 to 1, higher means
    label 1 is likelier) and the statistics. Only the text is used for a
    score. Empty and null texts get a score like any other.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = stored(text_statistics(known, "text", "id"), "text_statistics")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isNotNull())
    sample = stats.join(marked, "id").orderBy(F.xxhash64("id"), "id").limit(train_rows)
    ensemble = fit_rules(sample)
    return stats.select(F.col("id").alias(id_col), ensemble.score().alias("score"), *STATISTICS)
