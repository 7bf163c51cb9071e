"""Operators for preparing text corpora: cleaning, scanning, labelling, joining and encoding documents."""
