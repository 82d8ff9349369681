"""Batch jobs run by the CLI. Each reads its inputs and writes to an output directory.

A job writes only its own named subdirectories of ``output`` and a ``report.json``. Rerunning it, including
after an interruption, overwrites or updates those outputs. Other contents of ``output`` are not modified.
"""
