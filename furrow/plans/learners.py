"""Any learner through one experiment run: fitted on the training part, scored on the holdout, archived and logged.

A learner is a Spark ML ``Estimator``.  The run calls only ``fit`` on labelled rows and ``transform`` on rows without
the target, and reads the column ``predicted_label``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators.models import balanced_weights, class_counts, majority_label
from furrow.operators.parts import holdout_ids, holdout_rows, id_truth, labelled_train_rows
from furrow.plans.experiment import check_predictions, record_run, run_id, score
from furrow.session import stored
from furrow.sources.sinks import write_table

PREDICTED = "predicted_label"


class OneLabel(Transformer):
    """Gives every row the same label."""

    def __init__(self, label: str):
        super().__init__()
        self.label = label

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTED, F.lit(self.label))


class MajorityLabel(Estimator):
    """Learns the label with most rows."""

    def _fit(self, dataset: DataFrame) -> OneLabel:
        return OneLabel(majority_label(dataset).first()[0])


class BalancedClassifier(Estimator):
    """A Spark ML classifier on the measures and text columns, each class weighing the same.

    Missing measures become the median; missing and unseen levels are a level of their own.
    """

    def __init__(self, classifier: Estimator):
        super().__init__()
        self.classifier = classifier

    def _fit(self, dataset: DataFrame) -> Transformer:
        measures, texts = list(presets.MEASURES), list(presets.CATEGORICALS)
        filled, codes, flags = ([f"{c}_{kind}" for c in names] for names, kind in (
            (measures, "filled"), (texts, "code"), (texts, "flags")))
        weights = balanced_weights(class_counts(dataset, presets.TARGET, presets.LABELS))
        weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col(presets.TARGET)]
        labels = StringIndexerModel.from_labels(list(presets.LABELS), inputCol=presets.TARGET, outputCol="label_index")
        classifier = self.classifier.copy({
            self.classifier.featuresCol: "features", self.classifier.labelCol: "label_index",
            self.classifier.weightCol: "weight"})
        return Pipeline(stages=[
            Imputer(strategy="median", inputCols=measures, outputCols=filled),
            StringIndexer(inputCols=texts, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=filled + flags, outputCol="features"),
            labels, classifier,
            IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=list(presets.LABELS)),
        ]).fit(dataset.withColumn("weight", weight))


def standard_learners() -> dict[str, Estimator]:
    return {
        "majority": MajorityLabel(),
        "decision_tree": BalancedClassifier(DecisionTreeClassifier(maxDepth=8, seed=presets.SPLIT_SEED)),
        "logistic": BalancedClassifier(LogisticRegression(maxIter=50, regParam=0.001)),
    }


def one_row_an_id(rows: DataFrame, target: str = presets.TARGET) -> DataFrame:
    """The smallest row of each id, without the target."""
    names = [c for c in rows.columns if c not in (presets.ID, target)]
    return rows.groupBy(presets.ID).agg(F.min(F.struct(*names)).alias("_r")).select(presets.ID, "_r.*")


def learner_trials(field_train: DataFrame, learners: Mapping[str, Estimator], out_root: str,
                   commit: str = "0000000") -> DataFrame:
    """One row of scores a learner.

    Below ``out_root`` each learner leaves its holdout labels, a summary and a ledger line.  A learner that fails is
    logged as crashed and the others still run; the error is raised at the end.
    """
    spark = field_train.sparkSession
    train = stored(labelled_train_rows(field_train), "trial_rows")
    rows, ids = stored(one_row_an_id(holdout_rows(field_train)), "trial_holdout"), holdout_ids(field_train)
    truth = stored(id_truth(field_train).join(ids, presets.ID, "left_semi"), "trial_truth")
    scores, crashed = [], None
    for name, learner in learners.items():
        start = time.time()
        summary = {"run_id": run_id(commit, start), "commit": commit, "benchmark": "full", "approach": name,
                   "metric_name": "balanced_accuracy", "metric_direction": "maximize", "metric_value": None,
                   "description": f"{name} on the hash holdout", "status": "ran", "error": None, "metrics": {}}
        try:
            labelled = learner.fit(train).transform(rows)
            pred = stored(labelled.select(presets.ID, F.col(PREDICTED).alias(presets.TARGET)), "trial_labels")
            check_predictions(pred, ids)
            write_table(pred, f"{out_root}/predictions/{summary['run_id']}", sort_by=[presets.ID])
            found = score(pred, truth, "full").drop("benchmark")
            summary["metrics"] = found.first().asDict()
            summary["metric_value"] = summary["metrics"]["balanced_accuracy"]
            scores.append(found.select(F.lit(name).alias("learner"), "rows", "balanced_accuracy", "recall_low",
                                       "recall_medium", "recall_high"))
        except Exception as exc:
            summary |= {"status": "crash", "error": f"{type(exc).__name__}: {exc}"}
            crashed = crashed or exc
        record_run(spark, out_root, summary | {"runtime_seconds": round(time.time() - start, 1)})
    if crashed:
        raise crashed
    return reduce(DataFrame.unionByName, scores)
