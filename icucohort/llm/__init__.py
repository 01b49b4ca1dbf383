"""Preparation of training text: tokens, near copies, mixing, search, formatting, sharding."""
