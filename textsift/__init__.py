"""textsift: labelled-text classification and table exploration on Spark.

The package is organised by role:

* ``sources``    -- reading tables under declared schemas, corpus lines, ranges, views.
* ``functions``  -- column expressions (line parsing, tokens, UTF-16 length, vector maths).
* ``operators``  -- DataFrame-in, DataFrame-out building blocks (embedding, scoring,
  metrics, folds, model fitting, table exploration).
* ``plans``      -- jobs that take ``(spark, root)``, read the tables under ``root`` and
  return the result DataFrame; some also write an output table.
* ``streaming``  -- Structured Streaming versions of the ingest, scoring and counting jobs.
"""

__version__ = "0.2.0"

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
