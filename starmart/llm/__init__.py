"""Preparing text corpora for language-model training.

Each module holds one operator as DataFrame functions: URL filters,
pseudonyms for personal data, quality and toxicity classifiers, substring and
near-duplicate removal, benchmark decontamination, language-model scores,
byte-level BPE, edit-distance fingerprints, conversation repair, language
identification and importance resampling. ``queries`` applies them to a folder
of corpus tables.
"""
