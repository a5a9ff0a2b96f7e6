"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame jobs over a ``documents`` table
(``doc_id`` unique, ``text``), plus thin functions of ``(spark, folder)`` that
apply it with production parameters.  Nothing outside this package imports it.
"""
