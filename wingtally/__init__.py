"""Spark pipelines that clean wide bird-checklist files and predict species presence.

``functions``   column expressions
``sources``     readers, writers and stored tables
``operators``   DataFrame transformations
``models``      classifier training, tuning, persistence and scoring
``jobs``        batch jobs from input paths to output paths
``streaming``   streaming equivalents of the batch jobs
``plans``       named queries over a directory of tables
"""

__version__ = "0.1.0"
