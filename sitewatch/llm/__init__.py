"""Preparation of training text at scale: copies, near copies, toxicity,
search, sharding, language-model scores, licences, packing, mixing, archives."""
