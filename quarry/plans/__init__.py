"""The jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file per input table. Jobs that
persist tables or exports write below the session's checkpoint folder.
"""
