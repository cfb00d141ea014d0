"""Column expressions shared by the jobs. All use built-in Spark SQL functions and run entirely in the JVM.

Arguments are column names or SQL expressions.
"""
