"""Predefined jobs over a `Dataset` folder. Each takes `(spark, folder)` and returns a DataFrame.

Jobs that write tables use a new lake in scratch space, so they never modify the input folder
or a production lake. If a job's result can be expressed in SQL, a `.sql` file of the same name
is stored alongside it; see `load_expected_sql`.
"""
