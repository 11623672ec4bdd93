"""Jobs over a data folder: one function per query, taking ``(spark,
data_dir)`` and returning a DataFrame, plus the flows that write every
output of a job."""
