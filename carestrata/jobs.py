"""Registry of jobs that run on a feed directory, keyed by name. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import inspect

from carestrata.analytics import jobs as analytics
from carestrata.gold import jobs as gold
from carestrata.landing import jobs as landing
from carestrata.profiling import jobs as profiling
from carestrata.quality import jobs as quality
from carestrata.reports import jobs as reports
from carestrata.silver import jobs as silver
from carestrata.streaming import jobs as streaming

JOBS = {
    name: job
    for module in (
        landing,
        silver,
        gold,
        quality,
        reports,
        analytics,
        profiling,
        streaming,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
