"""Gain intervals against a bootstrap that copies customers. The predictions are made up for the test."""

import random

import numpy as np
from churnlab.plans import modelling


def test_every_resampler_is_compared_with_the_original(spark, sf_small):
    rows = modelling.resampler_gain_intervals(spark, sf_small).collect()
    assert len({(r["model"], r["sampler"], r["metric"]) for r in rows}) == len(rows) == 27
    assert all(r["lower"] <= r["upper"] and r["gain"] == r["value"] - r["base"] for r in rows)
    assert all((r["verdict"] == "better") == (r["lower"] > 0) for r in rows)
