"""Readers for the vendor's feeds, landed text files, relational databases and the built-in stock list."""
