"""Predefined pipelines over a directory of trip tables.

Every plan takes ``(spark, data_dir)``, composes jobs and operators with the project's standard parameters and returns
the result. Any output is written to a new ``Workspace``. Where DuckDB can express the same result, a ``*_SQL``
reference query follows the plan, and the test suite checks that the two match.
"""
