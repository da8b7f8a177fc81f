"""Ready-made queries over a warehouse folder of Parquet tables.

Every function here takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a lazy DataFrame. Report figures that need parameters use
the defaults of the annual and quarterly runs; the underlying operators take
them as arguments.
"""
