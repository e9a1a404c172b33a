"""Landing zone that preserves raw import payloads as text files before they are parsed."""

from uuid import uuid4

from pyspark.sql import DataFrame

ENVELOPE_SCHEMA = "request_id bigint, requested_at timestamp_ntz, payload string"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_payloads(requests: DataFrame, landing_dir: str) -> DataFrame:
    """Write requests as JSON Lines to a new subdirectory and read them back with a fixed schema.

    Each payload is wrapped in a JSON envelope, so line breaks and nulls cannot corrupt record
    boundaries and the files remain splittable.
    """
    path = f"{landing_dir}/{uuid4().hex}"
    requests.select("request_id", "requested_at", "payload").write.options(
        **_JSON_OPTIONS
    ).json(path)
    reader = requests.sparkSession.read.schema(ENVELOPE_SCHEMA).options(**_JSON_OPTIONS)
    return reader.json(path, mode="FAILFAST")
