"""Football player and transfer-market analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and writers, ``plans`` the batch jobs over the football tables and
``streaming`` the jobs that update tables incrementally as new rows arrive.
"""
