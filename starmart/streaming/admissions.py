"""Structured Streaming jobs over admission records arriving as Parquet files.

Every job reads the admission files as a stream with the declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes to a
sink that is exactly-once across restarts:

* append-only results go to Spark's file sink, whose commit log never
  publishes a micro-batch twice;
* running aggregates are written whole per micro-batch (complete mode) by
  replacing the sink folder, which is idempotent when a batch is replayed.

`run_available` drains whatever has arrived and stops (the `availableNow`
trigger), so the same code serves a scheduled catch-up run and, with another
trigger, a continuously running query.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.scalar import sas_date
from starmart.operators.dimensions import fact_immigration
from starmart.operators.staging import clean_immigration
from starmart.plans.inputs import Inputs
from starmart.schemas import ADMISSIONS_SCHEMA, FACT_IMMIGRATION
from starmart.session import warehouse_dir


def read_admission_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Admission files arriving in `folder` (those matching `file_glob`) as a stream.

    `folder` may be a glob over several delivery folders.
    """
    reader = spark.readStream.schema(ADMISSIONS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _source(spark: SparkSession, base_dir: str, source: str | None) -> tuple[str, str | None]:
    """The folder to watch: `source` if given, else the delivery's admissions.

    A folder of part files is watched itself; a single file is watched by its name,
    since a stream can only read folders.
    """
    if source:
        return source, None
    base, name = base_dir.rstrip("/"), "admissions.parquet"
    first = (spark.read.schema(ADMISSIONS_SCHEMA).parquet(f"{base}/{name}")
             .select("_metadata.file_name").first())
    return (base, name) if first and first[0] == name else (f"{base}/{name}", None)


def _locations(spark: SparkSession, job: str, source: str,
               checkpoint: str | None, sink: str | None) -> tuple[str, str]:
    """Default checkpoint and sink folders, distinct per job and per source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    sink = sink or f"{warehouse_dir(spark)}/streams/{job}-{tag}"
    # Beside the sink, so that the next application goes on where this one stopped.
    checkpoint = checkpoint or f"{sink.rstrip('/')}_checkpoint"
    return checkpoint, sink


def run_available(writer: DataStreamWriter) -> None:
    """Process every input available now, then stop; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_date", T.DateType()),
    T.StructField("i94port", T.StringType()),
    T.StructField("arrivals", T.LongType()),
])
PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("null_pct", T.DoubleType()),
])


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The sink's rows; empty with `schema` when nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replace_folder(sink: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)
    return write


def stream_arrivals_per_day_port(spark: SparkSession, base_dir: str, source: str | None = None,
                                 checkpoint: str | None = None,
                                 sink: str | None = None) -> DataFrame:
    """Running arrival counts per (arrival day, port); late records update old days.

    No watermark is set, so no record is ever dropped for lateness; the state
    holds one count per (day, port).
    """
    folder, file_glob = _source(spark, base_dir, source)
    checkpoint, sink = _locations(spark, "arrivals_per_day_port", f"{folder}/{file_glob}",
                                  checkpoint, sink)
    counts = (read_admission_stream(spark, folder, file_glob)
              .where(F.col("arrdate").isNotNull())
              .groupBy(sas_date("arrdate").alias("arrival_date"), "i94port")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    run_available(counts.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(_replace_folder(sink)))
    return read_sink(spark, sink, ARRIVALS_SCHEMA)


def stream_dedup_admissions(spark: SparkSession, base_dir: str, source: str | None = None,
                            checkpoint: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Each record id passed once, as first delivered; later deliveries are dropped.

    The ids already passed live in the checkpointed state store, so a restart
    never emits an id twice; the file sink commits each micro-batch once.
    """
    folder, file_glob = _source(spark, base_dir, source)
    checkpoint, sink = _locations(spark, "dedup_admissions", f"{folder}/{file_glob}",
                                  checkpoint, sink)
    first_seen = (read_admission_stream(spark, folder, file_glob)
                  .where(F.col("cicid").isNotNull())
                  .dropDuplicates(["cicid"]))
    run_available(first_seen.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .option("path", sink))
    return read_sink(spark, sink, ADMISSIONS_SCHEMA)


def stream_null_profile(spark: SparkSession, base_dir: str, source: str | None = None,
                        checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """The NULL profile of admission records, maintained as records stream in.

    One running aggregate row (rows seen and NULLs per column) is the only
    state; each micro-batch rewrites the 28-row profile.
    """
    folder, file_glob = _source(spark, base_dir, source)
    checkpoint, sink = _locations(spark, "null_profile", f"{folder}/{file_glob}",
                                  checkpoint, sink)
    stream = read_admission_stream(spark, folder, file_glob)
    counts = stream.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in stream.columns])

    def write(batch: DataFrame, _batch_id: int) -> None:
        # `batch` is the single running-count row; reshape it as a profile.
        entries = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).alias("null_count"))
            for f in ADMISSIONS_SCHEMA.fields]))
        profile = batch.select(F.col("_rows").alias("row_count"), entries.alias("e")).select(
            "e.column_name", "e.data_type", "row_count", "e.null_count",
            F.try_divide(F.col("e.null_count") * F.lit(100.0), F.col("row_count"))
            .alias("null_pct"))
        profile.write.mode("overwrite").parquet(sink)

    run_available(counts.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint).foreachBatch(write))
    return read_sink(spark, sink, PROFILE_SCHEMA)


def stream_fact_immigration(spark: SparkSession, base_dir: str, source: str | None = None,
                            checkpoint: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Fact rows built continuously from streamed admissions.

    Cleaning is row-local (broadcast code lists), and the known country and
    state codes come from the static temperature and demographics tables,
    computed once and joined to each micro-batch as a stream-static semi join.
    """
    folder, file_glob = _source(spark, base_dir, source)
    checkpoint, sink = _locations(spark, "fact_immigration", f"{folder}/{file_glob}",
                                  checkpoint, sink)
    src = Inputs(spark, base_dir)
    cleaned = clean_immigration(read_admission_stream(spark, folder, file_glob), src.labels,
                                src.labels_bounded)
    fact = fact_immigration(cleaned, src.country_codes, src.state_codes)
    run_available(fact.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .option("path", sink))
    return read_sink(spark, sink, FACT_IMMIGRATION.schema)

