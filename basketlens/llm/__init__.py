"""Preparation of text corpora for language-model training.

Operators over documents, web pages and conversations: cleaning, duplicate
removal, benchmark decontamination, tokenisation and packing.  Every operator
takes DataFrames and returns a DataFrame; ``queries`` holds whole jobs taking
``(spark, folder)``.
"""
