"""The jobs: each module holds DataFrame transforms and ``*_job(spark, folder)`` functions that read the tables."""
