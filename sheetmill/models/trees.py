"""Decision tree classifiers for rows whose ``features`` column is an array of small integers."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.storage.filesystem import Location
from sheetmill.storage.scratch import checkpoint_with_metrics
from sheetmill.storage.store import Change

log = logging.getLogger(__name__)

MODEL = "model"
ACCURACY = "accuracy"

# Spark only samples for split points when the example count exceeds the square of this value.
_MAX_BINS = 4_096


@dataclass(frozen=True)
class Classifier:
    """A decision tree and its class labels. Without training data it has no tree and no labels."""

    labels: list[str]
    tree: DecisionTreeClassificationModel | None

    @classmethod
    def train(cls, examples: DataFrame, depth: int) -> "Classifier":
        """Train a classifier that predicts ``label`` from ``features``.

        Duplicate examples are first aggregated into weighted rows. This keeps the training set
        small and makes the tree independent of row order and partitioning.
        """
        weighted, metrics = checkpoint_with_metrics(
            examples.groupBy("features", "label").count(), labels=F.collect_set("label")
        )
        labels = sorted(metrics["labels"])
        if not labels:
            return cls(labels, None)
        class_index = F.array_position(F.lit(labels), weighted["label"]) - 1
        estimator = DecisionTreeClassifier(
            featuresCol="vector",
            labelCol="class",
            weightCol="count",
            rawPredictionCol="",
            maxDepth=depth,
            maxBins=_MAX_BINS,
            impurity="entropy",
            seed=0,
        )
        return cls(
            labels,
            estimator.fit(
                _with_feature_vector(weighted).withColumn("class", class_index)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        labels = json.loads(Location(spark, f"{model_dir}/labels.json").read_text())
        tree = (
            DecisionTreeClassificationModel.load(f"{model_dir}/tree")
            if labels
            else None
        )
        return cls(labels, tree)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if self.tree:
            self.tree.save(f"{model_dir}/tree")
        Location(spark, f"{model_dir}/labels.json").create_text(json.dumps(self.labels))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``confidence``, its class probability at the leaf."""
        if self.tree is None:
            return df.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        scored = self.tree.transform(_with_feature_vector(df))
        class_index = F.expr("int(array_position(shares, array_max(shares))) - 1")
        return scored.withColumn(
            "shares", vector_to_array(scored["probability"])
        ).select(
            *df.columns,
            F.get(F.lit(self.labels), class_index).alias("predicted"),
            F.array_max("shares").alias("confidence"),
        )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(df["features"]))


def train_and_save(change: Change, labelled: DataFrame, depth: int) -> Classifier:
    """Train on the rows that are not ``held_out``, and save the model and its per-label accuracy.

    Returns the model as reloaded from the store.
    """
    model_dir = change.replace_folder(MODEL)
    Classifier.train(labelled.filter("NOT held_out"), depth).save(
        change.spark, model_dir
    )
    model = Classifier.load(change.spark, model_dir)

    predictions_by_label = model.predict(labelled.filter("held_out")).groupBy("label")
    metrics = F.count("*").alias("n_held_out"), F.expr(
        "avg(int(predicted = label)) AS accuracy"
    )
    change.replace(ACCURACY, predictions_by_label.agg(*metrics))
    for label, n_held_out, accuracy in sorted(change.read(ACCURACY).collect()):
        log.info("%s: accuracy %s on %d held-out examples", label, accuracy, n_held_out)
    return model
