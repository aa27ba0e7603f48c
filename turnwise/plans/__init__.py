"""Jobs and analyses, grouped by domain.

Each consists of a DataFrame transformation and a thin ``(spark, data_dir)`` entry point that
applies it to a directory of Parquet tables.
"""
