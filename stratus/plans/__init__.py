"""Jobs over a folder of landed tables: each takes ``(spark, tables_dir, ...)``.

Each job names the tables it reads and returns a lazy DataFrame, except those
whose purpose is to write (ingest, refresh, quarantine), which write first and
return the written table read back.
"""
