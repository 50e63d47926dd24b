"""Writers for the bronze, silver, gold and quarantine zones."""

from curate.sinks.files import (
    overwrite_partitions,
    read_partitioned,
    write_compressed,
    write_partitioned_parquet,
)

__all__ = [
    "overwrite_partitions",
    "read_partitioned",
    "write_compressed",
    "write_partitioned_parquet",
]
