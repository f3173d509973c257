"""atlaspark: where are weighted, postal-coded records concentrated?

A PySpark library that geocodes register rows through a cached cascade of
lookup tables, projects the points to a metric coordinate system, assigns
them to polygon zones with a distributed grid-cell spatial join and derives
per-zone, per-year totals, shares, rankings, coverage figures, text reports
and dot-density tables.  Every step is a DataFrame transformation that runs
on Spark; nothing passes whole through the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
