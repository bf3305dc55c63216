"""Read and write a station network's Parquet tables, which share one folder and have explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isoclime import schemas

# Split larger backlogs into several micro-batches to limit the work lost when a stream is interrupted.
MAX_BYTES_PER_TRIGGER = 512 << 30

TABLES = {
    "observations": schemas.READING,
    "observation_lines": schemas.FILE_LINE,
    "observation_feed": schemas.MESSAGE,
    "period_lines": schemas.KIND_LINE,
    "profile_lines": schemas.KIND_LINE,
    "centroid_lines": schemas.MODEL_LINE,
    "station_profiles": schemas.PROFILE,
    "excluded_stations": schemas.STATION,
    "preset_centroids": schemas.CENTROID,
    "embeddings": schemas.EMBEDDING,
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, which also truncates the DataFrame's lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Return a streaming DataFrame of the files that arrive under `path`, including its subfolders."""
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER,
    )
