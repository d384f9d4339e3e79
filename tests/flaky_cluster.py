"""Run operators on input whose tasks die halfway at their first attempt, and compare the results.

It is a script because retries need a session of their own. It is started outside the repository,
so that its tasks cannot import the library.
"""

import sys

from pyspark import TaskContext


def fail_midway_on_first_attempt(batches):
    for batch in batches:
        yield batch[: len(batch) // 2]
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        yield batch[len(batch) // 2 :]
