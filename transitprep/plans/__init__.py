"""End-to-end jobs: each reads the raw tables from a folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``; jobs that must persist results write
them below ``output_dir(spark, name)`` (the shared checkpoint folder unless
``spark.transitprep.output.dir`` names another).
"""
