"""Whole jobs over a folder of raw sources, each a function of
``(spark, source_dir)`` returning a DataFrame."""
