"""Named queries over a folder of Parquet tables.

Each query takes `(spark, tables)` and returns a DataFrame, where `tables` is the folder described in
`isoclime.sources.tables`. Queries that run a job write its output to a new subfolder of the shared
folder and return the rows read back from it.
"""
