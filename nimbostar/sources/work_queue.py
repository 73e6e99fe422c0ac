"""A resumable work queue for slow operations with side effects, such as requests to a service."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from nimbostar.operators.merge import find_missing_rows
from nimbostar.sources.files import glob_paths
from nimbostar.sources.scratch import new_scratch_path, scratch_scope
from nimbostar.sources.tables import Table


def process_pending_keys(
    keys: DataFrame,
    process_chunk: Callable[[DataFrame], DataFrame],
    results: Table,
    chunk_size: int,
) -> DataFrame:
    """Process each distinct row of ``keys`` that is missing from ``results``, and return all results.

    Pending keys are split into chunks of about ``chunk_size`` rows. ``process_chunk`` computes a chunk's results, which
    are committed before the next chunk starts. The results table is therefore the only state: a retried task repeats
    its part of one chunk, and a restarted job processes only the unfinished chunks.
    """
    spark = keys.sparkSession
    pending_keys = find_missing_rows(results.read(), keys.distinct(), keys.columns)
    if num_chunks := math.ceil(pending_keys.count() / chunk_size):
        with scratch_scope(spark):
            chunked_df = pending_keys.withColumn(
                "_chunk", pmod(xxhash64(*keys.columns), lit(num_chunks))
            )
            chunked_df.repartition("_chunk").write.partitionBy("_chunk").parquet(
                queue_dir := new_scratch_path(spark, "queue")
            )
            for chunk_path in glob_paths(spark, f"{queue_dir}/_chunk=*"):
                results.append(
                    process_chunk(spark.read.schema(keys.schema).parquet(chunk_path))
                )
    return results.read()
