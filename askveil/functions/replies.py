"""HTTP replies returned to senders and requesters."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from askveil.functions.arrays import record
from askveil.functions.text import format_template


def reply(status_code: int, template: str, **values: Column) -> Column:
    """Build a struct of an HTTP ``status_code`` and a ``message`` from ``format_template``."""
    return record(
        status_code=lit(status_code), message=format_template(template, **values)
    )
