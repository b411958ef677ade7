"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the result of the job of that name by a
different route (plain windows over whole series, ASOF joins), over views
named after the stored tables.  ``{{latest}}`` stands for the shared common
table expressions of ``_latest.sql`` over the staged events, and
``{{latest_merged}}`` for the same over the staged events plus the late
batch, ``{{sized}}`` for the latest usable trades of the feed with sizes.  Jobs that store a result and read it back share the SQL of the
result they store (see ``SAME_RESULT``).
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result equals that of another job with reference SQL.
SAME_RESULT = {
    "sink_by_record_class": "staged_events",
    "sink_by_trade_date": "latest_trades",
    "stream_latest_events": "eod_load",
    "stream_minute_bars": "minute_trade_bars",
}

_STAGED = "tick_events"
_STAGED_AND_LATE = "(SELECT * FROM tick_events UNION ALL SELECT * FROM late_ticks)"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of a job, with shared expressions filled in."""
    text = _read(SAME_RESULT.get(name, name))
    shared = _read("_latest")
    text = text.replace("{{sized}}", _read("_sized"))
    text = text.replace("{{latest_merged}}", shared.replace("{{events}}", _STAGED_AND_LATE))
    return text.replace("{{latest}}", shared.replace("{{events}}", _STAGED))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    own = [p.name[:-4] for p in resources.files(__package__).iterdir()
           if p.name.endswith(".sql") and not p.name.startswith("_") and p.name != "staged_events.sql"]
    return sorted(own + list(SAME_RESULT))
