"""Job entry points. Each job takes a SparkSession and a directory of landed tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory on shared storage. Where a
job can be expressed in SQL, ``sql/`` holds an independent reference query that the tests compare against.
"""
