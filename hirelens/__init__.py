"""hirelens: recruiting analytics on Spark.

Raw applicant-tracking exports (candidates, people, jobs, the hiring event
log, outreach messages, screen notes and small lookups) go in; cleaned model
tables, dashboard marts and report DataFrames come out.  Every operator is a
function from DataFrames to a lazy DataFrame, so Catalyst plans the whole
chain and nothing is collected on the driver.

Subpackages:

* ``functions``  column expressions: flag parsing, UTC times, trimming, rounding
* ``sources``    raw schemas, table loading, JSON/CSV/API-page scans and sinks
* ``operators``  building blocks: snapshots, duplicate flags, event keys, stages
* ``plans``      model tables, marts, reports and the named queries over a folder
* ``streaming``  resumable Structured Streaming refreshes
"""

from hirelens.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
__version__ = "0.1.0"
