"""Parquet tables hash-partitioned by key, so that a lookup of a few keys scans only a few partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, from_json, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketloom.operators.sizes import estimated_bytes

# Partition counts are powers of two up to this limit, so one list of hash buckets works for tables of any size.
_NUM_HASH_BUCKETS = 4096


def write_by_hash(df: DataFrame, path: str, key: str) -> None:
    """Overwrite the table at ``path``, hash-partitioned by ``key`` with each partition sized for about one task."""
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = min(
        _NUM_HASH_BUCKETS,
        2 ** (estimated_bytes(df) // max_partition_bytes).bit_length(),
    )
    hashed = df.withColumns(
        {"parts": lit(num_partitions), "part": pmod(xxhash64(key), lit(num_partitions))}
    )
    (hashed.repartition("part") if num_partitions > 1 else hashed).write.parquet(
        path, "overwrite", ["parts", "part"]
    )


def key_hashes(df: DataFrame, key: str) -> list[int]:
    """Collect the distinct hash buckets of ``key``, a few thousand at most. This triggers a Spark job."""
    return [
        row[0]
        for row in df.select(pmod(xxhash64(key), lit(_NUM_HASH_BUCKETS)))
        .distinct()
        .collect()
    ]


def read_by_hash(
    spark: SparkSession, path: str, schema: StructType, hashes: list[int] | None = None
) -> DataFrame:
    """Read the table. If ``hashes`` from ``key_hashes`` are given, prune partitions that cannot contain them."""
    df = spark.read.schema(
        StructType(schema.fields[:]).add("parts", "integer").add("part", "integer")
    ).parquet(path)
    if hashes is not None:
        buckets = from_json(lit(str(hashes)), "array<int>")
        df = df.filter(
            exists(buckets, lambda bucket: bucket % col("parts") == col("part"))
        )
    return df.drop("parts", "part")
