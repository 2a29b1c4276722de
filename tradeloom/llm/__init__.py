"""Operators that prepare text for training language models. The rest of the library doesn't depend on them."""
