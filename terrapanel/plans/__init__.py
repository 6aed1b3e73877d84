"""Jobs that read input tables, apply operators, write outputs and return the result.

Every job takes ``(spark, input_dir)``. Jobs that write output also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Multiple jobs can share an output directory.
"""
