"""Jobs: each takes ``(spark, data_dir)``, reads the raw tables and returns a
lazy DataFrame; ``stages`` writes the three pipeline tables.  The report and
model building blocks are also exposed as DataFrame functions."""
