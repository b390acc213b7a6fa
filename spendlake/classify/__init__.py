"""Spend classification: taxonomies, classifiers, and evaluation and tuning tools."""
