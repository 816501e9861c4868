"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees learn which statistics tell good texts from bad ones.  Every path from a
root to a node is a rule: some comparisons that all hold.  A lasso logistic regression
over the rules keeps the few that matter, and these become one Spark column expression,
so scoring a corpus runs without Python and without a model in memory.

The model is fitted on at most ``MOST_LABELLED`` labelled texts.  Null and empty texts
have all statistics 0 and are scored by the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.session import scratch_path

MOST_LABELLED = 20_000
TREES = 12
DEPTH = 3
PENALTY = 1e-3
Condition = tuple[str, str, float]


def features() -> dict[str, Column]:
    """Statistics of a text from the columns of ``with_statistics``, none of them null."""
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "different_words": share("n_distinct", "n_words"),
        "word_length": share("word_chars", "n_words"),
        "line_words": share("n_words", "n_lines"),
        "words": F.log1p("n_words"),
    }


def tree_rules(model, names: list[str]) -> list[tuple[Condition, ...]]:
    """The conditions on the way to every node of every tree, each set once."""
    rules: dict[tuple[Condition, ...], None] = {}

    def walk(node, path: frozenset[Condition]) -> None:
        if path:
            rules[tuple(sorted(path))] = None
        if node.subtreeDepth() == 0:
            return
        split = node.split()
        name, cut = names[split.featureIndex()], float(split.threshold())
        walk(node.leftChild(), path | {(name, "<=", cut)})
        walk(node.rightChild(), path | {(name, ">", cut)})

    for tree in model.trees:
        walk(tree._call_java("rootNode"), frozenset())
    return list(rules)


def holds(rule: tuple[Condition, ...]) -> Column:
    """1 where all conditions hold, else 0."""
    test = F.lit(True)
    for name, sign, cut in rule:
        test &= F.col(name) <= cut if sign == "<=" else F.col(name) > cut
    return test.cast("double")


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """Chance of a good text, from columns named as in ``features``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += holds(rule) * weight
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, label: str = "label") -> RuleModel:
    """Learn from rows of features and a 0/1 label; see ``choose_labelled`` for the bound."""
    spark = labelled.sparkSession
    path = scratch_path(spark, "labelled-features")
    names = list(features())
    labelled.select(F.col(label).cast("double").alias("label"), *names).write.parquet(path)
    rows = spark.read.parquet(path).coalesce(4)
    found = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(found) < 2:
        return RuleModel(30.0 if found.get(1.0) else -30.0 if found else 0.0, [])
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.6").fit(assembled)
    rules = tree_rules(forest, names)
    if not rules:
        share = found[1.0] / sum(found.values())
        return RuleModel(float(_logit(share)), [])
    columns = [holds(r).alias(f"rule_{i}") for i, r in enumerate(rules)]
    marked = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(
        rows.select("label", *columns)
    )
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60)
    fitted = lasso.fit(marked.select("label", "features"))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w])


def _logit(p: float) -> float:
    from math import log

    return log(p / (1 - p))
