"""Test that the classifier fits only on the training split and that all scoring paths agree."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from stormsieve.errors import MissingInputError
from stormsieve.plans.malware import experiments
from stormsieve.plans.malware.classifier import (
    Classifier,
    evaluation_prediction,
    with_verdict,
)
from stormsieve.sources.tables import create_literal_table
from tests.support import assert_rows

BENIGN = "Benign (Low Risk)"
MALWARE = "Malware (High Risk)"


def test_evaluation_prediction_and_verdict_differ_only_at_threshold(spark):
    scores_df = create_literal_table(
        spark, [(0.379,), (0.38,), (0.381,)], "probability double"
    )
    result_df = with_verdict(scores_df.withColumn("eval_flag", evaluation_prediction()))
    assert_rows(
        result_df,
        [(0.379, 0, 0, BENIGN), (0.38, 0, 1, MALWARE), (0.381, 1, 1, MALWARE)],
    )


def test_missing_model_or_training_data_raises(spark, empty_source, tmp_path):
    with pytest.raises(MissingInputError, match="'train'"):
        Classifier.load(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no training samples"):
        experiments.predict_probability(spark, empty_source)
