"""End-to-end jobs. Reporting jobs take ``(spark, source_dir)``, where
``source_dir`` holds one ``<table>.parquet`` per landed table, and return a
lazy DataFrame."""
