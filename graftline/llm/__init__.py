"""Operators that prepare text corpora for training language models. The warehouse does not depend on them."""
