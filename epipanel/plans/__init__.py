"""Jobs: each reads a folder of tables and returns the DataFrame of one product.

Every job is a function ``job(spark, tables_dir, **params)``. The functions
only wire sources to operators; all data work is in ``epipanel.operators``.
"""
