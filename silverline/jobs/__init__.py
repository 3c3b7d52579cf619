"""Jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: bronze
``order_rows`` and ``product_rows``, the stored ``product_dim_state``, the
notification and message tables, ``landed_files`` and the stored audits and
model responses.  Parameters such as the run id and the run clock have fixed
defaults so that every job is reproducible; pass others as keywords.
"""
