"""Operators that prepare text for language-model training, each a DataFrame function over tables of any size."""
