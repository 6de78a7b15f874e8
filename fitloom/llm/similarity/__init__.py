"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

``sets`` builds each document's shingle set, ``prefixes`` selects prefixes and counts matches on rare shingles,
``crowds`` counts matches on hot shingles shared by many prefixes, and ``join`` provides the operators.
"""
