"""tracewell: Spark jobs for follow-up surveys of students who have left school.

The library classifies free-text district answers with an editable rule pack,
standardises districts and demographic fields, reconciles overlapping bucket
tabs that share no row id, builds report and BI tables, and keeps the latest
form submission per student current from a stream of posts.

Every job is a chain of ``DataFrame -> DataFrame`` functions over whole tables.
"""

# Stored results are used again only by the version that made them; raise it when results change.
__version__ = "0.3.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

