"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown over the statistics of a labelled sample. Every path from a
root to a node is a rule, a conjunction of comparisons. A logistic model with a lasso
penalty weighs the rules and sets most weights to zero; what is left is compiled into
one Spark column expression, so scoring needs no model object and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.llm.samples import labelled_sample
from veil.session import ensure_checkpoint_dir

CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, whatever its language; all are 0 for an empty one."""
    size = F.length(text)
    words = F.split(text, " ")
    share = lambda left: F.coalesce(F.try_divide(left, size), F.lit(0.0)).cast("double")
    without = lambda pattern: size - F.length(F.regexp_replace(text, pattern, ""))
    return {
        "chars": size.cast("double"),
        "word_size": F.coalesce(F.try_divide(size, F.size(words)), F.lit(0.0)).cast("double"),
        "distinct_words": F.when(size == 0, 0.0).otherwise(F.size(F.array_distinct(words)) / F.size(words)),
        "upper": share(without("[A-Z]+")),
        "digits": share(without("[0-9]+")),
        "symbols": share(without("[!-/:-@\\[-`{-~]+")),
        "bars": share(size - F.length(F.replace(text, F.lit("|"), F.lit("")))),
        "lines": share(size - F.length(F.replace(text, F.lit("\n"), F.lit("")))),
    }


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> set[Rule]:
    """Every path below a root in the printed form of a tree ensemble, as a conjunction of comparisons."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif m := CONDITION.match(line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3], float(m[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``bias`` alone decides where no rule holds."""

    names: tuple[str, ...]
    bias: float
    weights: tuple[tuple[Rule, float], ...]

    def holds(self, rule: Rule) -> Column:
        tests = [F.col(self.names[i]) <= v if op == "<=" else F.col(self.names[i]) > v for i, op, v in rule]
        return reduce(lambda a, b: a & b, tests)

    def score(self) -> Column:
        """Probability of label 1 as an expression over the columns of :func:`statistics`."""
        total = reduce(lambda a, b: a + b, [F.when(self.holds(r), w).otherwise(0.0) for r, w in self.weights], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def fit_rules(sample: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule ensemble to a bounded sample with ``text`` and a 0/1 ``label``.

    With no rows, or rows of one label only, there are no rules and the score is constant.
    """
    ensure_checkpoint_dir(sample.sparkSession)
    names = tuple(statistics(F.lit("")))
    rows = sample.select(F.col(label).cast("double").alias("label"), *[c.alias(n) for n, c in statistics(F.col("text")).items()]).coalesce(8).checkpoint()
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, count):
        return RuleModel(names, 0.0 if not count else 5.0 if ones else -5.0, ())
    vectors = VectorAssembler(inputCols=list(names), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(names, 0.0, ())
    model = RuleModel(names, 0.0, ())
    fired = rows.select("label", F.array([model.holds(r).cast("double") for r in rules]).alias("fired"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired.select("label", array_to_vector("fired").alias("features")))
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleModel(names, float(lasso.intercept), kept)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that ``label`` is 1, to ``doc_id`` and every whole text of ``docs``.

    At most ``sample_rows`` labelled documents are used to fit; the rows to learn from are
    those in ``labels``. A null text is scored as an empty one, repeated rows are scored each.
    """
    model = fit_rules(labelled_sample(docs, labels, [label], sample_rows), label)
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", *[c.alias(n) for n, c in statistics(text).items()])
    return measured.select("doc_id", model.score().alias("score"))
