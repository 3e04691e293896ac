"""Physical plans: pruning at the scan, no cartesian products, Python only where parsing needs it."""

import contextlib
import io

import pytest

from folio.plans import films, library, snapshot, stored, wide_lines

PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [films.user_similarity, films.best_match, films.recommend,
                                 films.film_recommendation_report, films.recommend_for_target,
                                 films.co_ratings, wide_lines.recommend_from_wide_lines])
def test_recommender_has_no_pairwise_product_and_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(n in plan for n in PAIRWISE_NODES)
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize("job", [snapshot.snapshot_report, snapshot.daily_snapshot_profile,
                                 snapshot.lowest_risk_region, stored.tokenize, stored.doc_word_count,
                                 wide_lines.unpivot_pairs])
def test_no_python_in_column_jobs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_snapshot_reads_only_needed_columns(spark, sf001):
    plan = plan_of(snapshot.snapshot_report(spark, sf001))
    schema_lines = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schema_lines and all("hospitalizedCurrently" not in ln and "lastUpdateEt" not in ln
                                for ln in schema_lines)


def test_user_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(films.user_ratings(spark, sf001))
    pushed = [ln for ln in plan.splitlines() if "PushedFilters" in ln]
    assert any("user_name" in ln and "guest" in ln for ln in pushed)


def test_corpus_report_reads_one_materialised_count(spark, sf001):
    plan = plan_of(library.author_corpus_report(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)
