import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import mix_sources, poisson_quantile, source_rates
from orderlake.llm.queries import source_mix
from tests.comparing import Result
from tests.conftest import MULTI_PARTITION_CONF, configured
from tests.llm.corpora import make_documents_df

SOURCES = ["hot"] * 6400 + ["mid"] * 1600 + [None] * 400 + ["rare"] * 4


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [(i, f"{i:05}", "en", source) for i, source in enumerate(SOURCES)]
    )


def test_poisson_quantile_matches_exact_inverse_cdf(spark):
    def invert_cdf(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (mean, p)
        for mean in (0.01, 1.0, 7.5, 3000.0)
        for p in (1e-9, 0.3, 0.5, 0.9, 1 - 1e-9)
    ]
    cases_df = spark.createDataFrame(cases, "mean double, level double")
    rows = cases_df.select(poisson_quantile(F.col("mean"), F.col("level"))).collect()
    assert [row[0] for row in rows] == [invert_cdf(*case) for case in cases]


def test_mix_matches_source_weights_with_poisson_copy_counts(docs, scattered):
    rates_df = source_rates(docs, {"hot": 2, None: 1, "rare": 1, "absent": 9}, epochs=2)
    rows = mix_sources(docs, rates_df).collect()
    shares = {
        source: n / len(SOURCES) / 2
        for source, n in Counter(r.source for r in rows).items()
    }
    assert shares == pytest.approx({"hot": 0.5, None: 0.25, "rare": 0.25}, abs=0.02)

    copy_counts = Counter(row.doc_id for row in rows)
    assert {(r.doc_id, r.copy) for r in rows} == {
        (i, c) for i in copy_counts for c in range(copy_counts[i])
    }
    hot_copy_counts = [copy_counts[i] for i in range(SOURCES.count("hot"))]
    assert np.var(hot_copy_counts) == pytest.approx(np.mean(hot_copy_counts), rel=0.1)


def test_default_weight_is_square_root_of_source_size(docs):
    shares = {row.source: row.share for row in source_rates(docs).collect()}
    sqrt_sizes = {"hot": 80, "mid": 40, None: 20, "rare": 2}
    assert shares == pytest.approx(
        {source: n / sum(sqrt_sizes.values()) for source, n in sqrt_sizes.items()}
    )


def test_global_order_depends_only_on_seed(spark, docs):
    rows = mix_sources(docs).collect()
    with configured(spark, MULTI_PARTITION_CONF):
        assert mix_sources(docs.repartition(7)).collect() == rows
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert mix_sources(docs, seed=1).take(5) != rows[:5]


def test_excludes_sources_without_text(spark):
    assert mix_sources(make_documents_df(spark, [(1, None), (2, "")])).collect() == []


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        source_rates(docs, {"hot": -1})


def test_mixes_supplied_corpus_without_python_udfs(spark, data_dirs):
    result = Result.of(source_mix(spark, data_dirs["sf0.01"]))
    assert 850 < len(result.rows) < 1150
    assert "Python" not in result.plan
