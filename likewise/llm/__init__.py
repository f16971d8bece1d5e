"""Preparation of text corpora for language-model training.

Language identification, exact and near deduplication, toxicity and secret
detection, fingerprints, language-model scoring, source mixing, sequence
packing and preference-chat formatting over tables of documents. Nothing
outside this subpackage imports it.
"""
