"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries whose jobs write tables run them in a fresh workspace. Most modules have a companion
``_sql`` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""

from datetime import UTC, date, datetime

# Default as-of date and timestamp for the queries.
RUN_DATE = date(2025, 6, 30)
RUN_TIME = datetime(2025, 6, 30, 6, tzinfo=UTC)
