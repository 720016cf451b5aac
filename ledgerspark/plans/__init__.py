"""Query plans over one data folder.

Each function takes ``(spark, data_dir)``, reads the stored tables it needs from
``data_dir`` and returns the result DataFrame without collecting it. Reference
SQL, where a query's result can be stated in SQL, sits beside the function as a
module constant and is used by the tests as an independent check.
"""
