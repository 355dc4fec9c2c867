"""Quality classifier: a sparse ensemble of rules that runs as one Spark column.

Shallow decision trees are grown on text statistics of a labelled sample.  Every path from a root is a rule, a
conjunction of thresholds.  A logistic regression with an L1 penalty weighs the rules and leaves out most of them.
The rest are compiled into a column expression, so scoring is plain Spark code without a model at run time.

Defined cases: a null text counts as empty and is scored like any other; with no or only one label the score is
the mean label, or 0.5 without any; repeated rows get the same score each; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import signals as s
from furrow.llm.labelled import fold, training_sample
from furrow.llm.tables import read_table, settled, spare_name, stored

SAMPLE_ROWS = 10_000
TREES = 12
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.3

#: A condition: feature, whether it must lie at or below the threshold, and the threshold.
Condition = tuple[int, bool, float]
Path = frozenset[Condition]


def statistics() -> dict[str, Column]:
    """Statistics of a text, over the columns of ``signals.with_words``."""
    return {
        "words": F.log1p(s.word_count()),
        "word_length": s.share(s.word_chars(), s.word_count()),
        "symbols": s.share(s.symbol_count(), s.word_chars()),
        "capitals": s.share(s.capital_letters(), s.word_chars()),
        "shouts": s.share(s.shouts(), s.word_count()),
        "same_lines": s.share(s.repeated_lines(), F.size("lines_")),
        "stutter": s.share(s.stuttered_words(), s.word_count()),
    }


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    prepared = s.with_words(docs, text, keep)
    return prepared.select(*keep, *[c.cast("double").alias(f"stat_{name}") for name, c in statistics().items()])


def tree_paths(description: str) -> list[Path]:
    """All paths from a root to another node, read from a forest's printed trees."""
    found: dict[Path, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < len(m[1])]
            path.append((len(m[1]), (int(m[2]), m[3] == "<=", float(m[4]))))
            found[frozenset(c for _, c in path)] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(found)


def holds(path: Path, features: list[str]) -> Column:
    tests = [F.col(features[i]) <= at if below else F.col(features[i]) > at for i, below, at in sorted(path)]
    return reduce(lambda a, b: a & b, tests)


def fit_rules(sample: DataFrame, features: list[str]) -> tuple[float, dict[Path, float]]:
    """Intercept and weighted rules from a stored table of statistics with a ``label``."""
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        mean = min(max(float(next(iter(counts), 0.5)), 0.01), 0.99)
        return math.log(mean / (1 - mean)), {}
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(sample)
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="0.6", seed=7
    ).fit(vectors)
    paths = tree_paths(forest.toDebugString)
    if not paths:
        mean = counts.get(1, 0) / sum(counts.values())
        return math.log(mean / (1 - mean)), {}
    rules = array_to_vector(F.array(*[holds(p, features).cast("double") for p in paths]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    model = lasso.fit(sample.select(F.col("label").cast("double").alias("label"), rules.alias("features")))
    weights = zip(paths, model.coefficients.toArray().tolist(), strict=True)
    return float(model.intercept), {p: w for p, w in weights if w}


def compiled(intercept: float, rules: dict[Path, float], features: list[str]) -> Column:
    """The ensemble as a column: the logistic function of the weights of the rules that hold."""
    total = F.lit(intercept)
    for path, weight in rules.items():
        total = total + F.when(holds(path, features), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def quality_column(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Column:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fold.

    The column reads the statistics that ``measured`` adds.
    """
    sample = stored(measured(training_sample(docs, labels, "quality", sample_rows), ["label"]), "statistics")
    features = [f"stat_{name}" for name in statistics()]
    return compiled(*fit_rules(sample, features), features)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, from 0 to 1; higher means that label 1 is likelier."""
    score = quality_column(docs, labels)
    return measured(docs, ["doc_id"]).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored at the threshold or above, with the columns they came with."""
    held = spare_name(docs, "row_")
    score = quality_column(docs, labels)
    rows = measured(docs.select(F.struct("*").alias(held), "text"), [held])
    return rows.select(held, settled(score >= THRESHOLD).alias("kept_")).where("kept_").select(f"{held}.*")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the documents table, learned from the labels table."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
