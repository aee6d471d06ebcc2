"""End-to-end jobs and named queries.

Every query function takes ``(spark, root)`` where ``root`` is the folder holding the raw
tables (``climate_daily``, ``yield_history``, ``department_shapes``, ``yield_forecasts``) and
returns a lazy DataFrame. Jobs that must persist tables write under
:func:`agroclimate.session.scoped_dir` (one folder per job and input folder).
"""
