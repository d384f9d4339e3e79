"""Check that every corpus operator gives the same result when tasks fail once and are retried.

This is a standalone script because task retries require a separate Spark session. It is launched
from outside the repository so that its tasks cannot import the library.
"""

import sys
from pathlib import Path

from pyspark import TaskContext


def die_after_the_first_row(batches):
    for batch in batches:
        yield batch[:1]
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        yield batch[1:]


def main() -> None:
    sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    from tests.llm.corpus import DOCUMENTS_SCHEMA
    from tests.llm.operators import OPERATORS, ROWS
    from tests.support import assert_same_table
    from touchline.runtime import create_local_df, map_concurrently
    from touchline.session import build_session

    spark_conf = {"spark.sql.shuffle.partitions": "3", "spark.log.level": "OFF"}
    spark = build_session("local[4,2]", spark_conf)
    baseline_df = create_local_df(spark, ROWS, DOCUMENTS_SCHEMA).coalesce(1)
    flaky_df = baseline_df.repartition(3).mapInArrow(
        die_after_the_first_row, DOCUMENTS_SCHEMA
    )
    map_concurrently(
        spark,
        lambda op: assert_same_table(op(flaky_df), op(baseline_df)),
        OPERATORS.values(),
    )


if __name__ == "__main__":
    main()
