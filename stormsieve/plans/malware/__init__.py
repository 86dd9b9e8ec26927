"""Malware classifier training, evaluation, scoring and the end-to-end pipeline."""
