"""Check that every job with a SQL definition matches it exactly, on a small extract with added edge-case rows."""

import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.collisions import with_colliding_rows
from tests.comparison import assert_matches_sql
from tests.conftest import start_session
from tests.extracts import Extract, with_edge_case_rows
from tiffin.catalog import all_jobs
from tiffin.definitions import build_definition_sql, has_definition

JOBS = [job for job in all_jobs().values() if has_definition(job)]


def failures_of(
    jobs: list[Callable], data_dir: str, extract_dir: Path
) -> dict[Callable, str]:
    """Map each job to the traceback from its SQL comparison, or an empty string if it passes.

    A few jobs run concurrently because a single small job leaves most cores idle.
    """

    def check_job(job: Callable) -> str:
        try:
            assert_matches_sql(
                job(spark, source_dir), source_dir, build_definition_sql(job)
            )
        except Exception:
            return traceback.format_exc()
        return ""

    with start_session() as spark, ThreadPoolExecutor(3) as pool:
        source_dir = with_colliding_rows(
            with_edge_case_rows(Extract(f"{data_dir}/sf0.001"))
        ).write(extract_dir)
        return dict(zip(jobs, pool.map(check_job, jobs)))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_definition(job, comparisons):
    if failure := comparisons.get(timeout=3600)[job]:
        pytest.fail(failure, pytrace=False)
