"""The jobs.  Each module holds DataFrame-level functions (tables in, report
out), a ``*_job(spark, base_dir)`` entry that reads the shop's tables from a
folder with one Parquet per table, and reference SQL for the results that
plain SQL can state."""
