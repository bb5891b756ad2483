"""Bands, facets and landed JSON pages on small hand-made inputs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from classpulse.functions.bands import diary_band, retention_band, sale_time_band
from classpulse.functions.facets import facet
from classpulse.sources.landing import read_landing_json


def test_bands(spark):
    df = spark.createDataFrame([(95.0, 100.0, 5), (80.0, 70.0, 45), (10.0, 69.9, 200),
                                (None, None, None)], "r double, d double, s long")
    got = [tuple(r) for r in df.select(retention_band("r"), diary_band("d"), sale_time_band("s")).collect()]
    assert got == [("good", "Em dia", "fast"), ("warning", "Atenção", "slow"),
                   ("bad", "Crítico", "very slow"), (None, None, None)]


def test_facets(spark):
    df = spark.createDataFrame([("critical", 5.0, "A", 40.0, 2), ("ok", 8.0, "B", 90.0, 0),
                                ("attention", 6.5, "B", None, 1)],
                               "level string, overall_average double, grade_format string, "
                               "pct_presence double, open_installments long")
    assert facet(df, "grade").count() == 1
    assert facet(df, "frequency").count() == 1
    assert facet(df, "financial").count() == 2
    assert facet(df, "all").count() == 3
    with pytest.raises(KeyError):
        facet(df, "nope")


def test_landing_json_unwraps_pages(spark, tmp_path):
    # Landed classes are made up for the test.
    lines = [{"branch": "HP", "class_id": 1, "name": "A - 2026.1", "situation": 1},
             {"data": [{"branch": "HP", "class_id": 2, "name": "B", "situation": 0}]},
             {"items": [{"branch": "RS", "class_id": 3, "name": "C", "situation": 1}]},
             {"classes": [{"branch": "RS", "class_id": 4, "name": "D", "situation": 1}]},
             {"error": "Nenhum registro encontrado"}]
    path = tmp_path / "classes.json"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    got = sorted(r.class_id for r in read_landing_json(spark, str(path), "erp_classes").collect())
    assert got == [1, 2, 3, 4]
    assert read_landing_json(spark, str(path), "erp_classes").filter(F.col("situation") == 1).count() == 3
