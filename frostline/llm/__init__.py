"""Text preprocessing for language-model training: deduplication, filtering, mixing and packing.

The operators take DataFrames of documents (``doc_id``, ``text`` and any other columns), pages or
embeddings. Multi-pass operators run eagerly, write intermediate results to scratch tables in
``spark.checkpoint.dir``, and retain only the table that backs their result. Columns added by an operator
overwrite input columns of the same name. Nothing else in the library imports this package.
"""
