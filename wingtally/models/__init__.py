"""Classifier training, tuning, persistence and inference.

Each row has a dense ``features`` column (``array<double>`` with no missing values) and a class ``label``.
"""
