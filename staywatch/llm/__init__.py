"""Corpus preparation for language model training: filtering, deduplication, tokenization, archiving and search."""

from staywatch.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
