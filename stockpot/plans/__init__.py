"""Named queries. Each takes a SparkSession and the data directory, and returns a DataFrame.

Queries only wire tables to operators and jobs. Where the expected result can be expressed in
DuckDB, the reference SQL is in ``sql/<name>.sql``; the tests compare the two.
"""
