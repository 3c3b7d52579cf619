"""Operators that prepare text corpora for language-model training.

Duplicates (exact, near, repeated passages), quality filters, tokenisation,
packing and language-model scoring, each as a ``DataFrame -> DataFrame``
function.  ``silverline.llm.jobs`` applies them to stored tables.
"""
