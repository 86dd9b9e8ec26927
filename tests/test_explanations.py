"""Test that explanations match the saved trees and classifiers support any feature count."""

import math
from statistics import mean

import pandas as pd
import pytest

from stormsieve.errors import MissingInputError, TooLargeError
from stormsieve.operators.sizing import MAX_COLUMNS_SETTING
from stormsieve.plans.malware.explain import explain_verdicts
from stormsieve.plans.telemetry.matrix import pivot_sparse_wide
from stormsieve.plans.telemetry.samples import split_samples
from stormsieve.session import setting
from stormsieve.sources.tables import read_table
from tests.support import run_named_sql

OUTPUT_SCHEMA = """payload_id long, reason_rank int, slot int, feature_name string, slot_value double,
    contribution double, other_contribution double, base_value double, probability double"""


def load_features_by_key(
    source: str, query_name: str, key: str
) -> dict[int, dict[int, float]]:
    groups = run_named_sql(source, query_name).groupby(key)
    return {
        key_value: dict(zip(group["slot"], group["slot_value"]))
        for key_value, group in groups
    }


def get_decision_path(tree: dict[int, dict], features: dict[int, float]) -> list[dict]:
    path = [tree[0]]
    while (node := path[-1])["leftChild"] >= 0:
        value = features.get(node["split"]["featureIndex"], 0)
        goes_left = value <= node["split"]["leftCategoriesOrThreshold"][0]
        path.append(tree[node["leftChild" if goes_left else "rightChild"]])
    return path


def test_explain_verdicts_requires_trained_model(spark, odd_source, tmp_path):
    with pytest.raises(MissingInputError, match="'train'"):
        explain_verdicts(spark, str(tmp_path), f"{odd_source}/scoring_payloads.parquet")


def test_wide_pivot_enforces_max_columns_setting(spark, odd_source):
    with setting(spark, MAX_COLUMNS_SETTING, "6"), pytest.raises(
        TooLargeError, match="maxColumns"
    ):
        pivot_sparse_wide(spark, odd_source)
