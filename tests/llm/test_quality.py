import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlake.llm import sketches
from orderlake.llm.quality import filter_quality, evaluate_quality
from orderlake.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, run_reference_sql


def with_symbols(text: str) -> str:
    return text.replace("e ", "e | ").replace("n ", "n # ")


def test_quality_metrics_match_reference_sql(spark, corpus_dir):
    metrics_df = quality_verdicts(spark, corpus_dir).drop("kept", "outliers")
    assert_same_rows(metrics_df, run_reference_sql(quality_verdicts, corpus_dir))


def test_verdicts_match_quality_labels(spark, data_dirs):
    labels = pq.read_table(f"{data_dirs['sf0.01']}/labels.parquet").to_pylist()
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, data_dirs["sf0.01"]).collect()
    }
    for label in labels:
        verdict = verdicts[label["doc_id"]]
        assert verdict.kept == (label["quality"] == 1 and not verdict.base_failed)


def test_thresholds_are_per_cohort_with_fallback_for_small_cohorts(spark, scattered):
    rows = [(n, generate_text(n), "en", "news") for n in range(150)]
    rows += [(n, with_symbols(generate_text(n)), "en", "code") for n in range(150, 190)]
    rows += [
        (-1, with_symbols(generate_text(-1)), "en", "news"),
        (-2, generate_text(-2).upper(), "en", "news"),
    ]
    rows += [
        (-3, with_symbols(generate_text(-3)), "en", None),
        (-4, with_symbols(generate_text(-4)), None, "code"),
    ]
    rows += [
        (-5, generate_text(-5), None, None),
        (-6, generate_text(-6, 49)),
        (-7, generate_text(-7, 50)),
    ]
    verdicts_df = evaluate_quality(make_documents_df(spark, rows), least_docs=30)
    assert {
        row.doc_id: row.outliers for row in verdicts_df.where("NOT kept").collect()
    } == {
        -1: ["symbols"],
        -2: ["capitals"],
        -3: ["symbols"],
        -4: ["symbols"],
        -6: [],
    }


def test_rows_with_duplicate_ids_are_evaluated_independently(spark):
    filtered_df = filter_quality(
        make_documents_df(spark, [(1, generate_text(1)), (1, "too short")])
    )
    assert [row.text for row in filtered_df.collect()] == [generate_text(1)]


def test_merged_sketch_quantiles_are_within_error_bound(spark, scattered):
    rng = random.Random(0)
    values = [0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1801)]
    df = spark.createDataFrame(
        [(n % 7, x) for n, x in enumerate(values)], "part int, x double"
    )
    partial_sketches = sketches.build_sketches(df, ["part"], "x").withColumn(
        "all", F.lit(0)
    )
    levels = {"low": 0.05, "middle": 0.5, "high": 0.99}
    merged_sketch = sketches.merge_sketches(partial_sketches, ["all"])
    estimates = sketches.read_quantiles(merged_sketch, ["all"], levels).first()
    assert estimates.n == len(values)
    for name, level in levels.items():
        exact = np.quantile(values, level, method="inverted_cdf")
        assert abs(estimates[name] - exact) <= sketches.RELATIVE_ERROR * (
            exact + sketches.UNIT
        )
