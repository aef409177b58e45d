"""Reports and batch jobs, one package per subject area.

Each package's modules transform DataFrames independently of their source. Its `queries` module
binds them to the input tables as functions of `(spark, data_dir)`, and its `sql` directory
specifies the exact results in plain SQL.
"""
