"""Spark jobs that turn monthly for-hire-vehicle trip files into a checked raw data layer.

The package is organised the way the work flows:

* ``sources``   - reading trip files, the source catalog and the staging table;
* ``functions`` - column expressions shared by the jobs (months, nulls, durations);
* ``operators`` - DataFrame-to-DataFrame building blocks (profiles, ids, samples, contexts);
* ``plans``     - composed batch jobs (ingest, raw layer, exploration) and their
  ``(spark, data_dir)`` entry points in ``plans.jobs``;
* ``streaming`` - Structured Streaming versions of ingest, raw layer and profiles.
"""

__all__ = ["schema"]
