"""Entry points for every model, job and analysis, each with the signature `(spark, data_dir)`.

`data_dir` is a directory of flat input tables (see `sources.tables`) and is never modified. Models and analyses also
accept a lakehouse root. Queries that write output use a new directory under `spark.checkpoint.dir` and return the
written rows. To write to a custom location, call the underlying jobs directly.
"""
