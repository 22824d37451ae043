"""waitlens: theme-park queue analytics as composable Spark DataFrame jobs.

The package turns landed wait-time API responses and collector files into a
typed, de-duplicated observation history, keeps that history current in batch
or with Structured Streaming, and reports closures and waits by park, ride,
date, weekday and hour. Side jobs build the park catalog, polling routes,
holiday calendars and the pilot park's train/validation/test features.

Layout:

- ``functions``: column expressions (parsing, coercion, local calendar, slugs).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sources``: declared-schema readers and the writers for every export.
- ``plans``: end-to-end jobs; each reporting job takes ``(spark, source_dir)``.
- ``streaming``: the incremental versions of the ingest and consolidation jobs.
- ``schemas``: declared schemas of every table and payload.
- ``session``: session settings and the shared checkpoint folder.
- ``python -m waitlens``: list and run the jobs from the command line.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
