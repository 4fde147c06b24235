"""Run small queries concurrently, since each one alone leaves most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def prefetch_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Iterator[Callable[[Query], pa.Table]]:
    """Submit the queries to a thread pool and yield a function that returns a query's result.

    Intended for use with ``yield from`` in a fixture.
    """

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {query: pool.submit(run_query, query) for query in queries}
    yield lambda query: (
        run_query(query) if futures[query].cancel() else futures[query].result()
    )
    pool.shutdown(cancel_futures=True)
