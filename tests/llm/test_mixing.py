from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)


def reference_poisson_quantile(uniform: float, mean: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform) if mean else 0
    )


def test_poisson_quantile_matches_reference_for_extreme_means(spark):
    cases = [
        (u, mean)
        for u in (1e-6, 0.05, 0.37, 0.5, 0.93, 0.999999)
        for mean in (0.0, 1e-4, 0.3, 1.0, 7.5, 5000.0)
    ]
    df = spark.createDataFrame(cases, "uniform double, mean double")
    for uniform, mean, actual in df.select(
        "*", poisson_quantile(col("uniform"), col("mean"))
    ).collect():
        assert actual == reference_poisson_quantile(uniform, mean)


@pytest.fixture(scope="module")
def skewed(spark):
    source = (
        when(col("id") < 15_000, "large")
        .when(col("id") < 18_000, "small")
        .when(col("id") < 19_000, "out")
    )
    return spark.range(20_000).withColumns(
        {"doc_id": col("id"), "text": lit("ten chars."), "source": source}
    )


def test_mix_matches_weights_and_is_shuffled(skewed):
    rows = mix_sources(
        skewed, {"large": 1, "small": 2, None: 1, "absent": 9}, epochs=2
    ).collect()
    expected = {"large": 10_000, "small": 20_000, None: 10_000}
    assert dict(Counter(row.source for row in rows)) == pytest.approx(
        expected, rel=0.04
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(row.source == "small" for row in rows[:2000]) == pytest.approx(
        1000, rel=0.1
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row["copy"]) for row in rows} == {
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    assert sum(doc_id not in copy_counts for doc_id in range(15_000)) == pytest.approx(
        15_000 * math.exp(-2 / 3), rel=0.04
    )


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    baseline = mix_sources(skewed).collect()
    assert mix_sources(skewed.repartition(5)).collect() == baseline
    assert mix_sources(skewed, seed=1).collect() != baseline


def test_default_weights_are_square_roots_of_source_sizes(spark):
    rates = compute_sampling_rates(
        documents(
            spark, [(1, "x" * 9, "a"), (2, "x", None), (3, None, "b"), (4, "", "b")]
        )
    ).collect()
    assert {row.source: row.target_share for row in rates} == {
        "a": 0.75,
        None: 0.25,
        "b": 0,
    }
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"a": 7.5 / 9, None: 2.5, "b": 0}
    )


def test_upsamples_edge_case_documents(spark):
    result = mix_sources(
        documents(spark, make_edge_case_documents()), exponent=1, epochs=30
    ).collect()
    copy_counts = Counter((row.doc_id, row.text, row.source) for row in result)
    assert set(copy_counts) == set(make_edge_case_documents())
    for row, input_count in Counter(make_edge_case_documents()).items():
        assert (
            10 < copy_counts[row] / input_count < 55
            and copy_counts[row] % input_count == 0
        )
    assert_extra_columns_preserved(result)


def test_empty_weights_return_no_rows_and_negative_weight_raises(skewed):
    assert mix_sources(skewed, {}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(skewed, {"large": -1})
