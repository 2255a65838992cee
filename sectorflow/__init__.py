"""Spark jobs that track money flow between stock-market sectors.

``functions``  column expressions for parsing and formatting values
``sources``    input tables, CSV files and persisted tables
``operators``  DataFrame-to-DataFrame analytics
``models``     forecasting, classification and clustering
``plans``      batch jobs, each a function of ``(spark, data_dir)``
``streaming``  the same outputs, updated incrementally as files arrive
"""

__version__ = "0.1.0"
