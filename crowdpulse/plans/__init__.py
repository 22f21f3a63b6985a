"""Ready-to-run queries: each reads the landed tables from a folder and
composes operators into the result a report or job needs.

Every query is a function ``(spark, folder) -> DataFrame``.
"""
