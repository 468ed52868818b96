"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The directory holds the tables in `schemas.TABLE_SCHEMAS` as `<name>.parquet`. A query that runs a
job writes to `output`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, used by the tests.
"""

from datetime import date, datetime

# Fixed defaults that make query results reproducible.
AUDIT_TIME = datetime(2025, 6, 1)
EARLIER_VERSION_CUTOFF = date(2025, 1, 1)
SERVING_VERSION = "v1.0"
