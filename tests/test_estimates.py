"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

from stockpot.operators import vocabulary
from stockpot.plans.evaluation import approx_distance_quantiles


def make_long_tailed_rows(spark, num_rows=200_000, num_partitions=7):
    """Build rows with up to three terms: one Zipf-distributed, one unique and one hot key."""
    terms_expr = "array('zipf' || int(exp(id % 9973 / 1000)), 'rare' || id, 'salt')"
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "if(id % 3 = 0, null, string(int(log2(id)))) AS site",
        f"slice({terms_expr}, 1, if(id % 50 = 1, 0, 3)) AS terms",
    )


def test_distinct_term_estimates_are_within_error_bounds(spark):
    df = make_long_tailed_rows(spark)
    term_lists = defaultdict(list)
    for site, terms in zip(*df.toArrow().to_pydict().values()):
        term_lists["site", site].append(terms)
        term_lists["all", None].append(terms)
    estimates = vocabulary.estimate_distinct_terms(df, "site").collect()
    assert len(estimates) == len(term_lists)
    for scope, site, usable_rows, estimate in estimates:
        exact_count = len(set().union(*term_lists[scope, site]))
        assert usable_rows == len(term_lists[scope, site])
        assert abs(estimate - exact_count) <= 0.05 * exact_count

    with_duplicates = vocabulary.estimate_distinct_terms(
        df.union(df).coalesce(1), "site"
    ).collect()
    assert {(*row[:2], row[3]) for row in with_duplicates} == {
        (*row[:2], row[3]) for row in estimates
    }


def test_distinct_term_estimate_is_zero_for_empty_input(spark):
    rows = vocabulary.estimate_distinct_terms(
        make_long_tailed_rows(spark, 0), "site"
    ).collect()
    assert [tuple(row) for row in rows] == [("all", None, 0, 0)]


def test_frequent_term_estimates_are_within_error_bounds(spark):
    df = make_long_tailed_rows(spark)
    counts_df = df.selectExpr("explode(terms) AS term").groupBy("term").count()
    exact_counts = dict(zip(*counts_df.toArrow().to_pydict().values()))
    total = sum(exact_counts.values())
    estimates = vocabulary.estimate_frequent_terms(df).collect()
    assert {row.term for row in estimates} >= {
        t for t, n in exact_counts.items() if n >= 0.002 * total
    }
    for term, estimate, total_occurrences in estimates:
        assert total_occurrences == total
        assert exact_counts[term] >= 0.001 * total
        assert abs(estimate - exact_counts[term]) <= 0.0005 * total
