"""Jobs: each takes (spark, data_dir) plus parameters and returns a result DataFrame.

``data_dir`` is a folder holding the stored tables as ``<name>.parquet``.
"""
