"""Named jobs over a data folder.

Each public function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns the job's result as a DataFrame. Where a job's answer
can be stated in plain SQL, the SQL sits beside it as a module constant and
the tests check the job against it with DuckDB.
"""
