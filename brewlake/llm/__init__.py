"""Preparation of training text: filtering, duplicate removal, tokenizing, packing.

Operators take and return DataFrames and keep to the columns they are told to read; ``jobs`` applies
each of them to the tables of a data folder.
"""
