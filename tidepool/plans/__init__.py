"""Runnable jobs: each function takes a session and a folder of input tables.

``<query>(spark, data_dir)`` returns the result DataFrame lazily; ``run_*``
jobs add the output steps (text exports, tables, restartable state).
"""
