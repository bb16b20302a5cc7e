"""DuckDB statements stating what the offer queries return.

Each ``NAME.sql`` computes the result of the query of that name over views
named after the input tables. They serve as independent statements of the
expected rows when testing the Spark jobs. ``{as_of}``, ``{as_of_date}`` and
``{since}`` are filled in by :func:`statement`; ``-- include: NAME`` pulls in
a shared ``NAME.sql`` block of common table expressions.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from giftrank import config

HERE = Path(__file__).parent

# Statements over every spend, whatever its time: they take a run time later than any event.
UNBOUNDED = {"merge_daily_interactions"}
END_OF_TIME = "9999-12-31 23:59:59"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def _expand(name: str) -> str:
    lines = []
    for line in (HERE / f"{name}.sql").read_text(encoding="utf-8").splitlines():
        if line.startswith("-- include: "):
            lines.append(_expand(line.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def statement(name: str, as_of: str = config.DEFAULT_AS_OF, since: dt.date = config.SINCE,
              audience_table: str = "audience_list") -> str:
    """The statement of ``name`` with its parameters filled in."""
    if name in UNBOUNDED:
        as_of = END_OF_TIME
    stamp = dt.datetime.fromisoformat(as_of)
    params = {
        "as_of": stamp.strftime("%Y-%m-%d %H:%M:%S"),
        "as_of_date": stamp.date().isoformat(),
        "since": since.isoformat(),
        "audience_table": audience_table,
    }
    if name in ("daily_offer_cycle", "rerun_after_stop", "offer_outcomes"):
        params["audience_table"] = "built_audience"
    return _expand(name).format(**params)
