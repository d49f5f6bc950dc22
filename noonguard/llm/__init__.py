"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or web pages: quality scoring and rules,
near-duplicate search, decontamination, license and personal-data scans, page extraction,
archives, sharding and sequence packing.
"""
