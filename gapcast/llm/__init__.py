"""Operators that prepare a text corpus for training language models. Nothing else in gapcast imports them."""
