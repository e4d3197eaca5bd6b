"""Whole jobs: the nightly extract, the dashboard refresh, the fraud study,
and one ``(spark, data_dir)`` entry per query in :mod:`forecourt.plans.jobs`."""
