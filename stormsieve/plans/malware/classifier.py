"""The gradient-boosted tree classifier and its feature vocabulary."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError
from stormsieve.functions.numeric import flag
from stormsieve.operators.boosting import saved_nodes, with_probability
from stormsieve.operators.ordered import top_k_per_group
from stormsieve.plans.telemetry.vocabulary import AnyVocabulary, load_vocabulary
from stormsieve.sources.outputs import get_current_version, publishing

# Probability threshold for classifying a record as malware.
DECISION_THRESHOLD = 0.38
# Verdict labels for predictions 0 and 1.
VERDICTS = ("Benign (Low Risk)", "Malware (High Risk)")
# Number of features in the importance ranking.
TOP_FEATURES = 15
TREES_FOLDER = "trees"


def evaluation_prediction(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return the evaluation prediction: 1 if `probability` is strictly above the threshold."""
    return flag(F.col("probability") > threshold)


def serving_prediction(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return the serving prediction: 1 if `probability` is at or above the threshold."""
    return flag(F.col("probability") >= threshold)


def with_verdict(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the serving `prediction` and its human-readable label, `verdict`."""
    predictions_df = scored_df.withColumn("prediction", serving_prediction(threshold))
    return predictions_df.withColumn(
        "verdict", F.get(F.lit(list(VERDICTS)), "prediction")
    )


def resolve_model_folder(spark: SparkSession, model: str) -> str:
    """Return the current model version's folder, or raise `MissingInputError` if there is none."""
    if folder := get_current_version(spark, model):
        return folder
    raise MissingInputError(
        f"There is no finished model in {model}. Run the 'train' stage first."
    )


@dataclass(frozen=True)
class Classifier:
    """The trained model and feature vocabulary required to score records."""

    trees: GBTClassificationModel
    vocabulary: AnyVocabulary

    @classmethod
    def load(cls, spark: SparkSession, model: str) -> Self:
        """Load the latest classifier published under `model`, or raise `MissingInputError`."""
        return cls.read(spark, resolve_model_folder(spark, model))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the classifier from a version folder."""
        trees = GBTClassificationModel.load(f"{folder}/{TREES_FOLDER}")
        return cls(trees, load_vocabulary(spark, folder))

    def save(self, spark: SparkSession, model: str | None) -> str:
        """Publish the classifier, replacing any previous one, and return its version folder."""
        with publishing(spark, model) as folder:
            self.write(spark, folder)
        return folder

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the trees and the ordered vocabulary to the version folder being published."""
        self.trees.save(f"{folder}/{TREES_FOLDER}")
        self.vocabulary.save(spark, folder)

    def score(self, records_df: DataFrame, by_name: bool = False) -> DataFrame:
        """Return each record's feature summary and malware `probability`."""
        vectors_df = self.vocabulary.with_vectors(records_df, by_name, batched=True)
        return with_probability(vectors_df, self.trees).drop("features")


def rank_features_by_split_count(
    spark: SparkSession, folder: str, k: int = TOP_FEATURES
) -> DataFrame:
    """Return the top `k` features by split count for the classifier in a version folder.

    Unlike MLlib's gain-based `featureImportances`, this reports per-feature and total split counts.
    """
    nodes_df = saved_nodes(spark, f"{folder}/{TREES_FOLDER}")
    split_counts_df = nodes_df.groupBy("slot").agg(F.count("*").alias("n_splits"))
    importance_df = split_counts_df.join(
        load_vocabulary(spark, folder).table(spark), "slot"
    )
    # At most one row per feature remains, so unpartitioned windows are safe.
    importance_df = importance_df.withColumn(
        "total_splits", F.sum("n_splits").over(Window.partitionBy())
    )
    ranked_df = top_k_per_group(
        importance_df,
        [],
        [F.desc("n_splits"), "feature_name", "slot"],
        k,
        "feature_rank",
    )
    return ranked_df.select("feature_rank", "feature_name", "n_splits", "total_splits")


def summarize_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return training rows, leaf count, minimum leaf size and feature count per saved tree."""
    is_leaf = F.col("slot").isNull()
    return (
        saved_nodes(spark, f"{folder}/{TREES_FOLDER}")
        .groupBy("tree_no")
        .agg(
            F.max("n_rows").alias("n_train"),
            F.count_if(is_leaf).alias("n_leaves"),
            F.min("n_rows").alias("smallest_leaf"),
            F.count_distinct("slot").alias("n_inputs_used"),
        )
    )
