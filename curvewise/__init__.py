"""curvewise: Spark jobs for daily epidemic counter series.

The package turns cumulative counters (per reporting area, per place, per
country) into daily increments, weekly and monthly statistics, straight-line
trends, rankings and k-means clusters of those trends, and publishes the
results as text, CSV and key-value records.  Every job takes and returns
Spark DataFrames; nothing but small per-group summaries ever reaches the
Spark driver.

Layout:

* ``sources``   -- typed, validated readers with a quarantine for bad rows
* ``functions`` -- column expressions (calendar weeks, names, number text)
* ``operators`` -- reusable table operators (increments, trends, statistics,
                   ranking, joins, k-means)
* ``plans``     -- the analyses, one function per report
* ``sinks``     -- text, CSV and key-value writers
* ``streaming`` -- Structured Streaming versions of the feed and report jobs
"""

from curvewise.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
