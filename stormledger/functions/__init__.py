"""Column expressions that use only Spark built-ins and are independent of the session time zone.

Arguments are column names or Spark SQL expressions. Longer expressions are written as SQL here and
in ``operators``, because each step of a ``Column`` chain costs a dozen calls into the JVM, and that
adds up to seconds on a table with dozens of parsed columns.
"""
