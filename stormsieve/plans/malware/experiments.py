"""Train the classifier directly from the source tables, and evaluate or apply it in the same run.

These jobs skip the CSV export. They produce the same split and classifier as the staged pipeline
does for the same logs, because both depend only on the content of the samples.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.operators.boosting import (
    Boosting,
    fit_boosted,
    staged_losses,
    with_probability,
)
from stormsieve.operators.metrics import choose_threshold, threshold_sweep
from stormsieve.operators.splits import TRAIN, VALIDATION, in_split
from stormsieve.plans.malware.classifier import (
    Classifier,
    evaluation_prediction,
    serving_prediction,
    rank_features_by_split_count,
    summarize_trees,
)
from stormsieve.plans.malware.explain import explain_verdicts
from stormsieve.plans.malware.score import score_lines, score_payloads
from stormsieve.plans.telemetry.samples import read_samples, with_split
from stormsieve.plans.telemetry.vocabulary import build_vocabulary
from stormsieve.sources.outputs import read_published
from stormsieve.sources.scratch import new_scratch_path
from stormsieve.sources.tables import create_literal_table, read_table, table_path

SCORE_TOLERANCE = 1e-12


class Experiment:
    """A source's split samples, their feature `vectors`, and a `classifier` fit on the train split.

    If `named` is false, the feature dictionary is not read and features are identified by index.
    """

    def __init__(
        self, spark: SparkSession, source: str, settings: Boosting, named: bool
    ) -> None:
        dictionary_df = (
            read_table(spark, source, "feature_dictionary") if named else None
        )
        self.samples = with_split(read_samples(spark, source, batched=True))
        vocabulary = build_vocabulary(self.samples, dictionary_df)
        self.vectors = vocabulary.with_vectors(self.samples, batched=True)
        self.trees = fit_boosted(self.vectors.filter(in_split(TRAIN)), settings)
        self.classifier = Classifier(self.trees, vocabulary)


def train_and_save(
    spark: SparkSession, source: str, model: str | None, settings: Boosting = Boosting()
) -> str:
    """Train a classifier on `source`, publish it under `model`, and return its version folder."""
    return Experiment(spark, source, settings, named=True).classifier.save(spark, model)


def boosted_classifier(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the classifier, then summarize the structure of each tree."""
    return summarize_trees(spark, train_and_save(spark, source, model, settings))


def boosted_training_curve(
    spark: SparkSession, source: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return the class-balanced train and validation log loss after each boosting round."""
    experiment = Experiment(spark, source, settings, named=False)
    split_dfs = [
        experiment.vectors.filter(in_split(name)) for name in (TRAIN, VALIDATION)
    ]
    sizes = [df.count() for df in split_dfs]
    losses = zip(*(staged_losses(df, experiment.trees) for df in split_dfs))
    return create_literal_table(
        spark,
        [
            (n_trees, *sizes, *round_losses)
            for n_trees, round_losses in enumerate(losses, start=1)
        ],
        "round_no int, n_train long, n_validation long, train_loss double, validation_loss double",
    )


def predict_probability(
    spark: SparkSession, source: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return each sample's malware probability with its evaluation and serving predictions."""
    experiment = Experiment(spark, source, settings, named=False)
    return with_probability(experiment.vectors, experiment.trees).select(
        "sample_id",
        "label",
        "split_name",
        "probability",
        evaluation_prediction().alias("eval_flag"),
        serving_prediction().alias("live_flag"),
    )


def threshold_tuning(
    spark: SparkSession, source: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return per-class validation recall at each threshold, flagging the best-balanced one."""
    experiment = Experiment(spark, source, settings, named=False)
    scored_df = with_probability(
        experiment.vectors.filter(in_split(VALIDATION)), experiment.trees
    )
    return choose_threshold(threshold_sweep(scored_df)).select(
        "threshold_pct",
        (F.col("fp") + F.col("tn")).alias("n_benign"),
        (F.col("tp") + F.col("fn")).alias("n_malware"),
        "tp",
        "fp",
        "malware_recall",
        "benign_recall",
        "meets_target",
        "chosen",
    )


def model_save_load(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Compare each sample's score before and after a save/load round trip of the classifier."""
    experiment = Experiment(spark, source, settings, named=True)
    model = model or new_scratch_path(spark, "model")
    experiment.classifier.save(spark, model)
    reloaded = Classifier.load(spark, model)
    before_df, after_df = (
        classifier.score(experiment.samples).select(
            "sample_id", F.col("probability").alias(name)
        )
        for classifier, name in (
            (experiment.classifier, "probability_before"),
            (reloaded, "probability_after"),
        )
    )
    score_diff = F.abs(F.col("probability_after") - F.col("probability_before"))
    return before_df.join(after_df, "sample_id").select(
        "sample_id",
        F.lit(reloaded.vocabulary.n_inputs).alias("n_inputs"),
        "probability_before",
        "probability_after",
        (score_diff <= SCORE_TOLERANCE).alias("unchanged"),
    )


def split_importance(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the classifier, then rank its top features by split count."""
    return rank_features_by_split_count(
        spark, train_and_save(spark, source, model, settings)
    )


def malware_score_payloads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the classifier, then score each payload with the reloaded model."""
    model = new_scratch_path(spark, "model")
    output = output or new_scratch_path(spark, "verdicts")
    train_and_save(spark, source, model, settings)
    score_payloads(spark, model, table_path(source, "scoring_payloads"), output)
    return read_published(spark, output, "verdicts")


def malware_explain_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the classifier, then list the top contributing features for each payload."""
    model = new_scratch_path(spark, "model")
    train_and_save(spark, source, model, settings)
    return explain_verdicts(
        spark, model, table_path(source, "scoring_payloads"), output
    )


def score_log_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the classifier, then score each well-formed line with the reloaded model."""
    model = new_scratch_path(spark, "model")
    output = output or new_scratch_path(spark, "verdicts")
    train_and_save(spark, source, model, settings)
    return score_lines(read_table(spark, source, "log_lines"), model, output)
