"""agroclimate: crop-yield and climate analytics as Spark DataFrame jobs.

Layers:

* ``sources``   – readers, writers and input validation for the raw and layered tables;
* ``functions`` – column-level helpers (number parsing, name normalisation, rounding);
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (cleaning, features, quality,
  key reconciliation, statistics, modelling, reporting, impact);
* ``plans``     – end-to-end jobs and named queries over a folder of input tables;
* ``streaming`` – Structured Streaming and incremental (upsert) versions of the jobs.
"""

__version__ = "0.1.0"
