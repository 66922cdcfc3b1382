"""Corpus preparation for language-model training: de-duplication, quality and
toxicity scoring, URL filtering, source mixing and tokenisation.

Each module holds one operator as a function from DataFrame to DataFrame, and
a job ``(spark, data_dir)`` that applies it to the whole input table.
"""
