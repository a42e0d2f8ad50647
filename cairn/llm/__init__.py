"""Operators for preparing text corpora to train language models.

Mixing, sharding, benchmark decontamination, near and exact duplicate removal,
toxicity and personal-data detection, and chat formatting.  Nothing else in the
library imports this subpackage.
"""
