"""Preparation of text corpora for language-model training: cleaning, near-duplicate and
repeat removal, tokenisation, packing, sharding, licence and URL filters."""
