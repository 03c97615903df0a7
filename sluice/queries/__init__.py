"""Ready-made jobs over a landing snapshot folder.

Each function takes a SparkSession and the folder that holds the snapshot's
Parquet tables (``delivery_lines``, ``delivery_files``, ``load_markers``,
``warehouse_statements``) and returns a DataFrame. Jobs that write tables
do so under a fresh folder inside the session's shared checkpoint folder.
"""
