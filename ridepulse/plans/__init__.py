"""Runnable jobs of ``(spark, data_dir)`` and composed dashboard refreshes."""
