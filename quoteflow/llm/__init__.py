"""Training-data preparation: operators over text documents and embeddings.

Each module holds one operator with its own general interface, and a query
function of ``(spark, data_dir)`` that applies it to the landed tables.
"""
