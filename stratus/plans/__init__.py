"""Jobs over a folder of stored tables.

Each job takes ``(spark, base_dir)``: it reads the tables it needs from
``base_dir``, runs the operators and returns the result as a lazy DataFrame.
"""
