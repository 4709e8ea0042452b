"""Job entry points. Each takes `(spark, location)` and returns a DataFrame.

Reports read `location`, which may contain an export or a store. Write jobs read the export at
`location` and commit to the store at `store_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Their results are read back from that store.

Date-dependent jobs take the date as a parameter with a fixed default instead of using the system
clock, so runs are reproducible.

`sql/` contains reference SQL queries for many of the jobs, which the tests compare results against.
"""
