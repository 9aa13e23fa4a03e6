"""Preparation of text corpora for training language models.

Each module is one operator over a table of texts: personal data, line and
document de-duplication, benchmark decontamination, quality rules, sequence
packing, language-model and toxicity scores, main text of web pages, and
sharding. ``queries`` applies them to the tables of a data folder.
"""
