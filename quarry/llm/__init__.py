"""Operations that prepare text and vectors for training language models.

Each module holds one operation as a function on DataFrames, plus a short job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
