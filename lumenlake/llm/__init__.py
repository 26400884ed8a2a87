"""Preparing text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
...) or a ``pages`` table (``page_id``, ``url``, ``html``).  Functions taking
DataFrames are the general interface; functions taking ``(spark, tables_dir)``
apply it to whole stored tables with production settings.
"""
