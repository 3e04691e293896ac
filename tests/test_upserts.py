"""Upserting jobs: re-running with the same input leaves the table as it was."""

import os
import tempfile

import pytest

from folio.plans import films, library, snapshot


@pytest.mark.parametrize("job", [films.clean_ratings, snapshot.latest_state_readings, library.crawl_latest_pages])
def test_rerun_changes_nothing(spark, odd, job):
    target = os.path.join(tempfile.mkdtemp(prefix="folio-upsert-"), "t")
    first = sorted(tuple(r) for r in job(spark, odd, target=target).collect())
    second = sorted(tuple(r) for r in job(spark, odd, target=target).collect())
    assert first == second and len(first) == len(set(first))


def test_staging_refuses_an_existing_target(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="folio-stage-"), "s")
    snapshot.state_snapshot_report(spark, sf001, target=target).collect()
    with pytest.raises(Exception):
        snapshot.state_snapshot_report(spark, sf001, target=target)
    with pytest.raises(Exception):
        snapshot.write_csv(spark, sf001, target=target)
