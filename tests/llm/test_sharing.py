"""Models reach Python workers that cannot import this package."""

import subprocess
import sys

import numpy as np
import pytest

from quarry.llm import quality, toxicity, url_filter
from quarry.llm.sharing import shared

ALONE = "import sys; from pyspark import cloudpickle; m = cloudpickle.loads(sys.stdin.buffer.read()); print(type(m).__name__); import quarry"


@pytest.mark.parametrize("model", [
    toxicity.ToxicityModel(np.arange(3), np.ones(3)),
    quality.Network(np.zeros(2), np.ones(2), [np.ones((2, 2)), np.zeros(2), np.ones((2, 1)), np.zeros(1)]),
    [url_filter.Grams(*[np.zeros(1)] * 5)],
])
def test_models_load_where_the_package_is_missing(spark, model, tmp_path):
    load = shared(spark, model)
    assert type(load()) is not None
    packed = load.__closure__[0].cell_contents.value
    ran = subprocess.run([sys.executable, "-c", ALONE], input=packed, capture_output=True, cwd=tmp_path, env={"PATH": "/usr/bin:/bin"}, timeout=60)
    assert ran.stdout.decode().strip() == type(model).__name__
    assert b"No module named 'quarry'" in ran.stderr  # the model was read although the import fails
