"""dimflow: dimensional-warehouse loading and reporting on Spark.

Sources (JDBC, CSV, JSON arrays, document collections, catalog tables) are
loaded as typed, key-checked dimensions; order lines are joined into a star
fact in batch or from a checkpointed stream of landed files; reports and
audits run over the stored tables.  Every job is a DataFrame plan that
Catalyst optimises; nothing passes through the Spark driver whole.
"""
