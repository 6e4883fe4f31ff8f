"""End-to-end jobs. Modules hold path-taking jobs and, per query, a function
``(spark, tables_dir) -> DataFrame`` that runs the job over a folder of tables."""
