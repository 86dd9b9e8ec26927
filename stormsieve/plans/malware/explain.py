"""Feature contributions that explain each verdict, to support analyst triage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.operators.boosting import saved_nodes, with_probability
from stormsieve.operators.contributions import Explainer
from stormsieve.plans.malware.classifier import (
    TOP_FEATURES,
    TREES_FOLDER,
    Classifier,
    resolve_model_folder,
)
from stormsieve.plans.telemetry.payloads import parse_payloads
from stormsieve.sources.outputs import publishing, write_table
from stormsieve.sources.tables import read_validated_parquet


def explain_verdicts(
    spark: SparkSession,
    model: str,
    payloads_path: str,
    output: str | None = None,
    k: int = TOP_FEATURES,
) -> DataFrame:
    """Write and return `reasons`: the top `k` contributing features for each distinct payload.

    Contributions are in malware log-odds. The listed contributions, `other_contribution` and
    `base_value` (the mean over the training samples) sum to the log-odds of `probability`.
    """
    model_folder = resolve_model_folder(spark, model)
    classifier = Classifier.read(spark, model_folder)
    vocabulary = classifier.vocabulary
    nodes_df = saved_nodes(spark, f"{model_folder}/{TREES_FOLDER}")
    explainer = Explainer.of(nodes_df, min(k, vocabulary.n_inputs))
    # This lookup is bounded by the model's node count, so it is safe to broadcast.
    feature_names_df = vocabulary.table(spark).filter(
        F.col("slot").isin(explainer.slots.tolist())
    )

    payloads_df = read_validated_parquet(
        spark, payloads_path, "scoring_payloads"
    ).select("payload_id", "calls")
    records_df = parse_payloads(payloads_df.dropDuplicates(["payload_id"]))
    vectors_df = vocabulary.with_vectors(records_df, by_name=True, batched=True)
    scored_df = with_probability(vectors_df, classifier.trees)
    explanation = F.inline(F.array(explainer.explain(F.col("features"))))
    reasons_df = (
        scored_df.select("payload_id", "probability", explanation)
        .select("*", F.posexplode("reasons").alias("place", "reason"))
        .select("*", "reason.*")
        .join(F.broadcast(feature_names_df), "slot")
        .select(
            "payload_id",
            (F.col("place") + 1).alias("reason_rank"),
            "slot",
            "feature_name",
            "slot_value",
            "contribution",
            "other_contribution",
            F.lit(explainer.base_value).alias("base_value"),
            "probability",
        )
    )
    with publishing(spark, output) as output_folder:
        return write_table(reasons_df, output_folder, "reasons")
