"""Whole jobs and query entry points.

Each ``run_*`` function takes ``(spark, tables_dir)``, reads the shop's
tables under ``tables_dir`` and returns the result DataFrame, using the
nightly job's standard parameters from ``cartwheel.plans.defaults``.  Jobs
that store tables on the way write them under the session's shared work
folder (``cartwheel.session.work_dir``).
"""
