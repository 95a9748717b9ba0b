"""The bank's batch jobs and reports, organized by domain.

Most consist of two functions. The transformation maps DataFrames to a DataFrame and works with any
data source. The job takes ``(spark, data_dir)``, reads the typed tables from that directory and
handles any writes. Jobs that write output also take an ``output_root``.
"""
