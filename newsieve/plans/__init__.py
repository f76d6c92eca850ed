"""Batch jobs. Each takes a SparkSession and a data directory and returns its main result.

Jobs that write output accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The saved model (`model_dir`), subword vocabulary (`pieces_path`) and
encoder vectors (`vectors_dir`) are read from the data directory unless a path is given. Where a
job's result can be expressed in SQL, the reference query is in the sibling `_sql` module, and the
tests compare the two.
"""
