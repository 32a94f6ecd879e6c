"""Operators for preparing text corpora: filtering, de-duplication, decontamination and packing.

Each module holds one operator as functions of DataFrames. ``queries`` applies them with production
parameters to a folder of tables. Nothing outside this subpackage depends on it.
"""
