"""Compare API usage between benign programs and malware."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.numeric import sum_where
from stormsieve.operators.cuts import best_cuts, candidate_cuts, cut_gain
from stormsieve.plans.telemetry.dictionary import with_feature_names
from stormsieve.plans.telemetry.lines import explode_features, read_parsed_lines
from stormsieve.plans.telemetry.samples import read_samples
from stormsieve.sources.scratch import checkpoint_rows
from stormsieve.sources.tables import read_table

# Class names, indexed by label.
CLASSES = ("benign", "malware")
MIN_SAMPLES_PER_SIDE = 20
MIN_GAIN = 1e-6
GAIN_TOLERANCE = 1e-12
CALL_PERCENTS = (50, 90, 99)
SKETCH_ACCURACY = 1000


def compute_value_histogram(samples: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return per-class sample counts by `feature_index` and `value`, along with the class sizes.

    A null sentinel index is appended to every sample to compute the class sizes in the same pass.
    """
    with_sentinel = samples.withColumns(
        {name: F.array_append(name, F.lit(None)) for name in ("apis", "counts")}
    )
    histogram = checkpoint_rows(
        explode_features(with_sentinel, "label")
        .groupBy("feature_index", F.col("feature_value").alias("value"))
        .agg(
            *(
                F.count_if(F.col("label") == i).alias(name)
                for i, name in enumerate(CLASSES)
            )
        )
    )
    totals_row = (
        histogram.filter(F.col("feature_index").isNull()).select(*CLASSES).first()
    )
    class_sizes = totals_row.asDict() if totals_row else dict.fromkeys(CLASSES, 0)
    return histogram.dropna(subset="feature_index"), class_sizes


def feature_usage_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and fraction of calling samples and the mean calls, per API and class."""
    histogram, class_sizes = compute_value_histogram(read_samples(spark, source))
    value = F.col("value")
    n_callers = {name: sum_where(value > 0, F.col(name)) for name in CLASSES}
    n_calls = {name: F.sum(value * F.col(name)) for name in CLASSES}
    usage = histogram.groupBy("feature_index").agg(
        *(n_callers[name].alias(f"n_{name}") for name in CLASSES),
        *(
            F.try_divide(n_callers[c], F.lit(class_sizes[c])).alias(f"{c}_rate")
            for c in CLASSES
        ),
        *(
            F.try_divide(n_calls[c], F.lit(class_sizes[c])).alias(f"{c}_mean")
            for c in CLASSES
        ),
    )
    return with_feature_names(
        usage, read_table(spark, source, "feature_dictionary")
    ).drop("is_mapped")


def feature_split_gains(spark: SparkSession, source: str) -> DataFrame:
    """Find each API's call count threshold that best separates malware from benign samples.

    Each class has a total weight of 0.5, so gain ranges from 0 to 0.25 despite class imbalance.
    """
    keys = ["feature_index"]
    histogram, class_sizes = compute_value_histogram(read_samples(spark, source))
    nonzero_bins = histogram.filter(F.col("value") != 0)
    # Derive the zero bins by subtraction to avoid materializing missing features.
    zero_bins = nonzero_bins.groupBy(keys).agg(
        F.lit(0.0).alias("value"),
        *((class_sizes[name] - F.sum(name)).alias(name) for name in CLASSES),
    )
    cuts = candidate_cuts(nonzero_bins.unionByName(zero_bins), keys, CLASSES)

    weights = []
    for side in ("below", "above"):
        benign, malware = (
            F.col(f"{c}_{side}") * (0.5 / max(class_sizes[c], 1)) for c in CLASSES
        )
        weights += [benign + malware, malware]
        cuts = cuts.filter(
            sum(F.col(f"{c}_{side}") for c in CLASSES) >= MIN_SAMPLES_PER_SIDE
        )
    best = best_cuts(
        cuts.withColumn("gain", cut_gain(*weights)), keys, MIN_GAIN, GAIN_TOLERANCE
    )
    return best.select(
        *keys,
        "cut",
        "gain",
        *(F.col(f"{c}_above").alias(f"n_{c}_above") for c in CLASSES),
    )


def approx_call_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of positive call counts per API and label, within 0.1% rank error."""
    probabilities = [pct / 100 for pct in CALL_PERCENTS]
    estimates_by_pct = F.map_from_arrays(F.lit(list(CALL_PERCENTS)), "estimates")
    return (
        explode_features(read_parsed_lines(spark, source), "label")
        .filter(F.col("feature_value") > 0)
        .groupBy("feature_index", "label")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("feature_value", probabilities, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.explode(estimates_by_pct).alias("pct", "estimate"))
        .select("feature_index", "label", "pct", "n_values", "estimate")
    )
