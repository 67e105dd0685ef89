"""Data-parallel training of word vectors and sentiment networks."""
