"""End-to-end jobs.

Each query function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Where a job also writes
output, the ``*_job`` entry point takes explicit input and output locations; the
query function writes into a fresh folder under the shared checkpoint folder.
Beside some jobs sits DuckDB SQL stating the same result, used by the tests.
"""
