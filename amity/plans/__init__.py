"""Jobs over the tables of one data folder: ``job(spark, data_dir, ...) -> DataFrame``."""
