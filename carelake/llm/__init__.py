"""Preparing text corpora for language-model training.

Duplicate removal, quality rules, decontamination, personal data, license and
address filters, main-text extraction, token files and sequence packing. Each
module holds one operator with its general interface; ``queries`` applies them
to the stored tables and returns one digest row per document, page or piece.
"""
