"""Jobs over the shop, payment, order, loan, sales and league tables.

Each public job takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. Where a job's result can be stated in
SQL, the SQL sits next to it as a constant for tests to compare against.
"""
