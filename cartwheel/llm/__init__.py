"""Preparing text corpora for language-model training.

One module per operator: toxicity scoring, exact and near-duplicate removal of
documents, vectors and lines, byte-pair encoding, secret scanning, web-archive
conversion, sequence packing and sharding.  Each module holds the operator on
any DataFrame and a job function of ``(spark, tables_dir)`` that applies it to
a whole table.
"""
