"""Named jobs: each takes a session and a data folder and returns a DataFrame.

Jobs read the input tables of the folder (``<data_dir>/<table>.parquet``)
and compose operators; parameters have the defaults the service uses.
"""
