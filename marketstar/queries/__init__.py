"""Jobs and reports as functions that take a session and a data directory and return a DataFrame.

The data directory holds the Parquet tables declared in `sources.tables`. Queries that write output
use a new directory under `spark.checkpoint.dir` and return the data read back from it; call the job
directly to choose the output path. The `sql` directory holds equivalent plain SQL for the tests.
"""
