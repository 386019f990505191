"""Complete jobs: each is ``job(spark, data_dir) -> DataFrame`` over the corpus tables."""
