"""Content hashes for identifying rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def row_digest(columns: Iterable[str]) -> Column:
    """Return the SHA-256 digest of ``columns``, ignoring nulls. Deterministic across sessions."""
    return unhex(sha2(to_json(struct(*columns), _JSON_OPTIONS), 256))
