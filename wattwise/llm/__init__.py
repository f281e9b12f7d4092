"""Preparing text, vectors and conversations for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a tables folder.  The per-batch helpers run in mapInArrow on whole Arrow
columns; the package is sent to the executors by ``batches.mapped``.

Unless an operator says otherwise, each row counts by itself: repeated rows give
repeated results, and an empty table gives an empty one.  Columns that an operator
does not name are kept by filters and ignored by the others, whatever their names.
"""
