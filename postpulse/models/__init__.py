"""Translators and classifiers that plug into the silver and gold layers."""
