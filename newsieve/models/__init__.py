"""Fitted classifiers that support feature extraction, DataFrame scoring, saving and loading.

A saved model is a folder of Parquet tables, committed as a single version, so saving again replaces
the entire model. Loading also accepts an unversioned folder that contains the same tables.
"""
