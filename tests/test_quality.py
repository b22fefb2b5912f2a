"""Data-quality jobs against their reference SQL on the odd tables."""

from __future__ import annotations

import pytest


def test_normalize_is_blind_to_padding_and_country_case(spark):
    from geoenrich.operators.clean import normalize_text

    cols = "id long, franchise_id long, franchise_name string, restaurant_franchise_id long, country string, city string, lat double, lng double"
    # made-up records: the same place typed three ways
    a = spark.createDataFrame([(1, 2, " Cafe  Rouge ", 3, "nl", "Amsé", 1.0, 2.0)], cols)
    b = spark.createDataFrame([(1, 2, "Cafe Rouge", 3, " NL ", "Amsé", 1.0, 2.0)], cols)
    out = normalize_text(a.unionByName(b)).collect()
    assert len(out) == 1
    assert out[0].franchise_name == "Cafe Rouge" and out[0].country == "NL" and out[0].city == "Amsé"
