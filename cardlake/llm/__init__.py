"""Operators for preparing language-model training text: quality rules and classifiers,
de-duplication, mixing, tokenization, language-model scoring and URL filtering."""
