"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of that name over the
pipeline tables, registered as views under their table names (``raw_messages``,
``aggregate_messages``, ``landed_aggregates``, ``feed_polls``, ``regions``).
Timestamps are returned as UTC wall-clock values. The test suite compares every
job that has such a file with its SQL.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose final result is, by design, the result of another job's SQL: the
# streaming forms given their whole input in one micro-batch, and the landing jobs.
SAME_RESULT_AS = {
}


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    for job, same in SAME_RESULT_AS.items():
        if same in out:
            out[job] = out[same]
    return dict(sorted(out.items()))
