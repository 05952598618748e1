"""Spark analytics for music play logs.

Given a log of who played which song and when (``listens``) and a song catalog
(``tracks``), the package computes favourite genres, genre loyalty, per-song play
statistics, night-time listening and chart-ready distributions, as lazy
``DataFrame -> DataFrame`` functions built from native Spark expressions.

Layout:

* :mod:`encore.functions` -- column expressions shared by the analyses.
* :mod:`encore.sources` -- declared schemas, readers and writers.
* :mod:`encore.operators` -- the analyses themselves.
* :mod:`encore.plans` -- multi-output jobs and one job per named analysis.
* :mod:`encore.streaming` -- incremental versions fed by Structured Streaming.
"""

from encore.params import AnalysisParams

__all__ = ["AnalysisParams"]
