"""Operators that prepare web text for language-model training, and the jobs built on them."""
