"""Operators that prepare text corpora for model training, as Spark jobs over document and page tables."""
