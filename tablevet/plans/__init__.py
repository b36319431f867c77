"""Composite plans: assessment, scoring, repair pipelines and edit-log replay."""
