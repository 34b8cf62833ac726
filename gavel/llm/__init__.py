"""Preparing web text for language-model training: extraction, filtering, matching, encoding and archives."""
