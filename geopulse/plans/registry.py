"""Name -> job function of ``(spark, folder)``, for the command line and the tests.

A function named ``<name>_job`` in :mod:`geopulse.plans.jobs` (computes a
result), :mod:`geopulse.plans.writers` (also stores or publishes it) or
:mod:`geopulse.streaming.jobs` (runs streaming stages) is the job ``<name>``;
where two modules share a name, the one that also writes is the job.
"""

from __future__ import annotations

from geopulse.plans import jobs


def _collect(module) -> dict:
    return {name[:-4]: getattr(module, name) for name in dir(module)
            if name.endswith("_job") and not name.startswith("_")}


COMPUTE_JOBS = _collect(jobs)
JOBS = {**COMPUTE_JOBS}
