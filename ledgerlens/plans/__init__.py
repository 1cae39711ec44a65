"""Named jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a store: a directory with one ``<table>.parquet`` per table. Time-dependent jobs also take ``as_of``,
and jobs that write output also take ``out_dir``. If a job can be expressed in SQL, the equivalent query is stored
next to it as ``<job>.sql``; the tests run that query in DuckDB and compare the results.
"""
