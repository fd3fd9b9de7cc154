"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

They connect the tables in :mod:`streamhealth.sources.tables` to the operators, plans and streams.
Queries that write data use a new temporary warehouse and return its contents, so they are safe to
rerun. Where a result can be expressed in SQL, ``sql/<name>.sql`` contains the reference query.
"""
