"""Reference SQL definitions of job results, in the DuckDB dialect.

Each definition is stored as `sql/<job name>.sql` in the job's package. It queries the raw feeds and
the shared CTEs in `warehouse/terms.sql`, and shares no code with the job, so the two results can be
compared on any extract that fits on a single machine.
"""

from collections.abc import Callable
from importlib.resources import files


def has_definition(job: Callable) -> bool:
    """Return whether the job has a SQL definition."""
    return "." in job.__module__ and _definition_file(job).is_file()


def build_definition_sql(job: Callable) -> str:
    """Build the job's full query over views named after the feeds. Omits unspecified values such as surrogate ids."""
    return with_common_ctes(read_raw_definition(job))


def read_raw_definition(job: Callable) -> str:
    """Read the job's raw SQL, which runs standalone only if it uses none of the shared CTEs."""
    return _definition_file(job).read_text(encoding="utf-8")


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a complete statement."""
    common_ctes = (files("tiffin.warehouse") / "terms.sql").read_text(encoding="utf-8")
    return f"{common_ctes}\nSELECT * FROM (\n{query}\n)"


def _definition_file(job: Callable):
    package = job.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{job.__name__}.sql"
