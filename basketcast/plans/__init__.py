"""End-to-end jobs that read a directory of raw tables and produce a result.

Every batch job takes `(spark, input_dir)` and returns a DataFrame. Jobs that write tables also take
`output_dir`, which defaults to a new subdirectory of the cluster's shared directory.
"""
