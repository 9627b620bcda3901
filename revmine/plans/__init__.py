"""Jobs: each reads a folder of tables and returns its result DataFrame.

Modules group the jobs by domain; ``*_SQL`` constants beside a job state the
same result in DuckDB SQL over the tables registered as views.
"""
