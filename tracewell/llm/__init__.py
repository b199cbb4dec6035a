"""Operators for preparing documents as training data: sharding, mixing, quality
and language classifiers, near-duplicates, rules, tokens, secrets and fingerprints.

Every operator takes a DataFrame with the columns of a documents table (doc_id,
text, lang, source, n_chars); other columns are allowed and never read.
"""
