"""Whole jobs and (spark, data folder) entry points over the stored tables."""
