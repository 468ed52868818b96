"""DuckDB SQL for the standardised training set. Fitted models have no SQL equivalent."""

from tallyrisk.queries.shared_sql import LABELLED_FEATURES
from tallyrisk.schemas import NUMERIC_FEATURES

_FILLED = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0) AS {name}"
    for name in NUMERIC_FEATURES
)
_SCALED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0)"
    f" AS {name}"
    for name in NUMERIC_FEATURES
)
REGRESSION_TRAINING_SET = f"""
    SELECT * REPLACE ({_SCALED}) FROM (SELECT * REPLACE ({_FILLED}) FROM {LABELLED_FEATURES})"""
