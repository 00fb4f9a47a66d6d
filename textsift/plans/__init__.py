"""Jobs: each takes ``(spark, root)``, reads the tables under ``root`` and returns a DataFrame.

Some jobs also write an output table (under the session's shared folder
unless a path is given) and return what was written. Several modules carry
DuckDB SQL that states the same result independently; the tests compare
the jobs with it.
"""
