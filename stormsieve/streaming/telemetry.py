"""Streaming jobs over logs and payloads: sample ingestion, API usage, scoring and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormsieve.functions.sparse import summary_features
from stormsieve.plans.malware.classifier import DECISION_THRESHOLD, Classifier
from stormsieve.plans.malware.score import payload_verdicts
from stormsieve.plans.telemetry.dictionary import with_feature_names
from stormsieve.plans.telemetry.lines import (
    explode_features,
    first_parse_error,
    is_malformed,
    parse_lines,
)
from stormsieve.plans.telemetry.payloads import parse_payloads
from stormsieve.plans.telemetry.samples import SAMPLE_KEY, with_fingerprint
from stormsieve.plans.telemetry.store import SAMPLES
from stormsieve.sources.batches import AppendTable, UpsertTable
from stormsieve.streaming.runner import deduplicate_stream, start

QUARANTINE = AppendTable(
    "quarantine", "file_name string, reason string, bad_token string, raw_line string"
)
FEATURE_USAGE = UpsertTable(
    "feature_usage",
    "feature_index string, feature_name string, n_lines long, n_malware_lines long, "
    "total_calls double",
    key=("feature_index",),
)
VERDICTS = AppendTable(
    "verdicts",
    "payload_id long, total_api_calls double, unique_apis_used long, probability double, "
    "verdict string",
)
PAYLOAD_HOURS = UpsertTable(
    "payload_hours",
    "capture_date date, capture_hour int, n_payloads long, n_idle long, total_calls double, "
    "max_apis_used long",
    key=("capture_date", "capture_hour"),
)


def collect_samples(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated samples to `SAMPLES` and malformed lines to `QUARANTINE`.

    The state holds fingerprints only, so a batch never has to read the stored samples.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            SAMPLES.write(
                batch_df.filter(F.col("reason").isNull()), output_dir, batch_id
            )
            QUARANTINE.write(
                batch_df.filter(F.col("reason").isNotNull()), output_dir, batch_id
            )
        finally:
            batch_df.unpersist()

    new_samples = deduplicate_stream(with_fingerprint(parse_lines(lines)), SAMPLE_KEY)
    malformed = lines.filter(is_malformed()).withColumn("fault", first_parse_error())
    quarantined = malformed.select("file_name", "fault.*", "raw_line")
    combined = new_samples.unionByName(quarantined, allowMissingColumns=True)
    return start(combined, process_batch, output_dir, interval)


def describe_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the label, API indices and summary features of each sample from `collect_samples`."""
    return SAMPLES.read(spark, output_dir).select(
        "label",
        F.array_join("apis", " ").alias("indices"),
        F.size("apis").alias("n_features"),
        *(
            value.alias(name)
            for name, value in summary_features(F.col("counts")).items()
        ),
    )


def maintain_feature_usage(
    lines: DataFrame,
    dictionary: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the name and cumulative usage counts of each observed API into `FEATURE_USAGE`."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        FEATURE_USAGE.write(
            with_feature_names(updates, dictionary), output_dir, batch_id
        )

    is_called = F.col("feature_value") > 0
    usage = (
        explode_features(parse_lines(lines), "label")
        .groupBy("feature_index")
        .agg(
            F.count_if(is_called).alias("n_lines"),
            F.count_if(is_called & (F.col("label") == 1)).alias("n_malware_lines"),
            F.sum("feature_value").alias("total_calls"),
        )
    )
    return start(usage, process_batch, output_dir, interval, "update")


def score_arriving_payloads(
    payloads: DataFrame,
    model_path: str,
    output_dir: str,
    interval: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> StreamingQuery:
    """Append one verdict per payload to `VERDICTS`. Fails before reading if the model is missing.

    Payloads are scored within each micro-batch, where a vocabulary of any size can be joined.
    """
    classifier = Classifier.load(payloads.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        VERDICTS.write(
            payload_verdicts(batch_df, classifier, threshold), output_dir, batch_id
        )

    unique_payloads = deduplicate_stream(
        payloads.select("payload_id", "calls"), ["payload_id"]
    )
    return start(unique_payloads, process_batch, output_dir, interval)


def maintain_payload_hours(
    payloads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert payload counts and API activity per capture hour into `PAYLOAD_HOURS`."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        PAYLOAD_HOURS.write(updates, output_dir, batch_id)

    records = parse_payloads(payloads.dropna(subset="captured_at"))
    activity = records.withColumns(summary_features(F.col("counts"))).drop(
        "apis", "counts"
    )
    hourly_metrics = (
        deduplicate_stream(activity, ["payload_id"])
        .groupBy(
            F.to_date("captured_at").alias("capture_date"),
            F.hour("captured_at").alias("capture_hour"),
        )
        .agg(
            F.count("*").alias("n_payloads"),
            F.count_if(F.col("unique_apis_used") == 0).alias("n_idle"),
            F.sum("total_api_calls").alias("total_calls"),
            F.max("unique_apis_used").alias("max_apis_used"),
        )
    )
    return start(hourly_metrics, process_batch, output_dir, interval, "update")
