"""Business jobs.  Each public function takes ``(spark, base_dir)``, reads the
named Parquet tables of ``base_dir`` and returns the job's result DataFrame.
A module-level ``<JOB>_SQL`` constant beside a job states the same result in
SQL over the same tables, as an executable specification for tests."""
