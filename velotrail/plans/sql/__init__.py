"""Reference SQL (DuckDB dialect) stating what each job returns, for tests against the jobs.

Each ``<job>.sql`` file reads views named after the input tables
(``trips_raw``, ``trip_files``, ``backfill_requests``). ``${trips}`` in a file
stands for ``trips.part``, the cleaning that most of them start from.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file in this package."""
    package = resources.files(__name__)
    trips = (package / "trips.part").read_text(encoding="utf-8")
    out = {}
    for item in package.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8").replace("${trips}", trips)
    return dict(sorted(out.items()))
