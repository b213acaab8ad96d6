"""quire: PySpark jobs for a book publisher's catalog, orders and contracts.

Sub-packages: ``sources`` (schemas, readers, writers, table store),
``functions`` (column expressions), ``operators`` (generic DataFrame
operators), ``plans`` (the jobs) and ``streaming`` (continuous jobs).
"""
