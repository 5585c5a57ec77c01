"""Operators that prepare text corpora for language-model training.

URL filtering, main-text extraction, quality rules, near-duplicate and
repeated-passage removal, benchmark decontamination, scans for secrets and
personal data, tokenised output, sequence packing, shuffled sharding, filter
audits and vector codes. Each operator takes
and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
