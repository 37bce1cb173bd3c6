"""Tests that the largest forest allowed by the default settings works within Spark's default heap size."""

import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from zonewatt.columns import FEATURES, TARGETS
from zonewatt.models import trees
from zonewatt.models.forecaster import Forecaster, ModelSpec
from zonewatt.operators.scaling import Scaler
from zonewatt.session import create_session


def build_complete_forest(spec):
    """Return parameters for a forest of complete, maximum-depth trees with random splits and values."""
    rng = np.random.default_rng(0)
    positions = np.arange(1, 2 ** (spec.family.max_depth + 1))
    keys = (
        trees.root_keys(np.arange(spec.family.trees))[:, None] + positions - 1
    ).ravel()
    nodes = trees.create_leaves(keys, len(TARGETS))
    is_internal = np.tile(positions <= positions[-1] // 2, spec.family.trees)
    nodes["feature"] = rng.integers(len(FEATURES), size=len(nodes), dtype=np.uint8)
    nodes["cut"][is_internal] = rng.integers(63, size=is_internal.sum(), dtype=np.uint8)
    nodes["value"] = rng.random((len(nodes), len(TARGETS)), np.float32)
    return {
        "edges": np.tile(np.linspace(0, 1, 63), (len(FEATURES), 1)),
        "nodes": nodes,
        "base": np.zeros(len(TARGETS)),
    }


def round_trip(model_dir):
    spark = create_session("local[2]", {"spark.driver.memory": "1g"})
    spec = ModelSpec.of("forest")
    columns = [*FEATURES, *TARGETS]
    parameters = build_complete_forest(spec)
    assert parameters["nodes"].nbytes > 220e6
    Forecaster(
        spec,
        parameters,
        Scaler(dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0)),
    ).save(spark, model_dir)
    features = [F.rand(seed).alias(name) for seed, name in enumerate(FEATURES)]
    df = spark.range(0, 50, 1, 1).selectExpr(
        "'AA' AS country_code", "timestamp_seconds(id) AS hourly"
    )
    df = df.select("*", *features)
    predictions = (
        Forecaster.load(spark, model_dir).predict(df).select(TARGETS).collect()
    )
    inputs = np.array(df.select(FEATURES).collect(), np.float32)
    assert np.allclose(predictions, trees.ensemble_predictor(parameters)(inputs))


def test_max_size_forest_round_trips_with_1gb_heap(tmp_path):
    # The heap limit cannot be lowered once the JVM has started, so run in a separate process.
    script = f"from {__name__} import round_trip; round_trip({str(tmp_path)!r})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
