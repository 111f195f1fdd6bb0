"""The clean request table without client identities, for outsiders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators.visits import path_of


def anonymised(clean: DataFrame, secret: str) -> DataFrame:
    """``host_key, method, path, protocol, status, content_size, time`` of every clean request.

    ``host_key`` is the SHA-256 digest of ``secret`` followed by the host: the same
    for all requests of a host, but nobody without the secret can try hosts
    out.  Query strings are cut off, as they may name people.
    """
    key = F.sha2(F.concat(F.lit(secret), F.col("host")), 256)
    return clean.select(key.alias("host_key"), "method", path_of().alias("path"), "protocol", "status", "content_size", "time")
