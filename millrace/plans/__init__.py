"""The jobs, one package per subject.

A job takes a session and its input folder and returns a table. Jobs that also write files take an `output`
folder, and replace only their own subfolders in it. Each package's `sql` module states the same results in
DuckDB SQL, which the tests compare the jobs with.
"""
